"""Clustering and rule mining on arbitrary sales CSV files, with no prior import step."""

from collections.abc import Collection
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    make_date,
    sort_array,
    struct,
    when,
)

from platemart.errors import InputError
from platemart.functions.dates import month_start, season
from platemart.functions.parsing import parse_scientific
from platemart.operators.inference import parse_as_type
from platemart.operators.lookups import Lookup
from platemart.operators.statistics import quartile_label
from platemart.plans.daily.modelling_tables import SALES_LEVELS
from platemart.plans.mining.associations import DAY_ITEMS, publish_context_rules
from platemart.plans.mining.type_codes import (
    K_MAX,
    K_MIN,
    TYPE_COLUMNS,
    cluster_profiles,
    publish_code_clusters,
    label_clusters_by_volume,
)
from platemart.session import run_concurrently, repartition_by_keys
from platemart.sources.csv_files import (
    RawCsvTable,
    list_csv_entries,
    read_raw_csv_table,
)
from platemart.sources.literals import create_literal_df
from platemart.sources.location import Location
from platemart.sources.outputs import OutputFolder
from platemart.sources.workspace import materialize, stage

# Accepted headers for each field, in order of preference. They must match exactly.
TYPE_HEADERS = tuple(name.upper() for name in TYPE_COLUMNS)
VOLUME_HEADERS = ("FOCUS_VOL", "VENTES", "VOL", "VOLUME", "volume", "qty")
DATE_HEADERS = ("DATE", "Date")
PERIOD_HEADERS = ("PERIOD", "MONTH_YEAR", "MOIS", "MONTH")
NUMERIC_CALENDAR_HEADERS = ("YEAR", "MONTH", "MOIS")
CALENDAR_FLAGS = tuple(name for name in DAY_ITEMS if name.startswith("EST_"))

# Profiles are dense arrays with one element per period, so a period column with more distinct values is rejected.
MAX_PERIODS = 10_000


def _parse_bounded_int(column: str, highest: int) -> Column:
    value = col(column)
    return when(value.between(1, highest) & (value % 1 == 0), value.cast("int"))


class SalesFile:
    """A sales CSV whose type, volume and period columns are detected by header, with data types inferred from values."""

    def __init__(
        self, table: RawCsvTable, name: str, date_columns: Collection[str] = ()
    ) -> None:
        self._table = table
        self.type_column = table.find(*TYPE_HEADERS)
        self.volume_column = table.find(*VOLUME_HEADERS)
        for field, headers in (("type", TYPE_HEADERS), ("volume", VOLUME_HEADERS)):
            if not table.find(*headers):
                raise InputError(
                    f"{name} has no {field} column ({', '.join(headers)}) among: {', '.join(table.header)}"
                )
        self._types = table.types({*DATE_HEADERS, *date_columns})

    def column_types(self) -> DataFrame:
        """Return the ``position``, ``header`` and ``inferred_type`` of every column."""
        rows = (
            (position, *column)
            for position, column in enumerate(
                zip(self._table.header, self._types.values()), 1
            )
        )
        schema = "position int, header string, inferred_type string"
        return create_literal_df(self._table.lines.sparkSession, rows, schema)

    def _typed(self, header: str) -> Column:
        column = self._table.column(header)
        return parse_as_type(column, self._types[column])

    def _with_calendar_numbers(self) -> DataFrame:
        """Parse each year or month column once, adding it as a numeric column named after its header."""
        headers = filter(self._table.find, NUMERIC_CALENDAR_HEADERS)
        return self._table.lines.select(
            "*",
            *(
                parse_scientific(self._table.column(header)).alias(header)
                for header in headers
            ),
        )

    def _period(self) -> Column:
        find_header = self._table.find
        if date_header := find_header(*DATE_HEADERS):
            return month_start(self._typed(date_header))
        if find_header("YEAR") and find_header("MONTH"):
            return make_date(
                _parse_bounded_int("YEAR", 9999),
                _parse_bounded_int("MONTH", 12),
                lit(1),
            )
        return (
            self._typed(find_header(*PERIOD_HEADERS))
            if find_header(*PERIOD_HEADERS)
            else lit(0)
        )

    def lines(self) -> DataFrame:
        """Return the rows that have a raw ``type_value`` and a ``period``, with their ``volume`` and item columns."""
        item_columns = {
            flag: self._typed(flag) for flag in CALENDAR_FLAGS if self._table.find(flag)
        }
        if self._table.find("MOIS"):
            item_columns["any_day"] = make_date(
                lit(2000), _parse_bounded_int("MOIS", 12), lit(1)
            )
        base_columns = {
            "type_value": col(self._table.column(self.type_column)),
            "period": self._period(),
            "volume": parse_scientific(self._table.column(self.volume_column)),
        }
        parsed_df = (
            self._with_calendar_numbers()
            .withColumns(base_columns | item_columns)
            .select(*base_columns, *item_columns)
        )
        if "any_day" in item_columns:
            parsed_df = parsed_df.withColumn("SAISON", season("any_day")).drop(
                "any_day"
            )
        # Filter on the period after staging; filtering earlier would parse every period twice.
        return stage(parsed_df.filter("type_value != ''")).filter("period IS NOT NULL")


def _build_profiles(sales_df: DataFrame) -> tuple[DataFrame, list[int | None]]:
    """Return each type's ``total`` and dense ``profile`` in period order, plus each period's year (or None)."""
    # Round so that floating-point summation order cannot make identical profiles differ.
    period_totals = materialize(
        sales_df.groupBy("type_value", "period").agg(
            expr("round(coalesce(sum(volume), 0), 9) AS sold")
        )
    )
    periods = [
        period
        for (period,) in period_totals.select("period")
        .distinct()
        .sort("period")
        .limit(MAX_PERIODS + 1)
        .collect()
    ]
    if len(periods) > MAX_PERIODS:
        raise InputError(
            f"the period column has more than {MAX_PERIODS} different values"
        )
    period_index = create_literal_df(
        sales_df.sparkSession,
        enumerate(periods),
        f"place int, {period_totals.select('period').schema.toDDL()}",
    )
    indexed_totals = repartition_by_keys(
        Lookup(period_index, "period").attach(period_totals, col("period")),
        "type_value",
    )
    sparse_entries = sort_array(collect_list(struct("place", "sold"))).alias("seen")
    # Densify by padding each entry with zeros for the preceding gap, which avoids a lookup per period.
    gap_zeros_sql = (
        "array_repeat(0D, own.place - coalesce(get(seen, number - 1).place + 1, 0))"
    )
    trailing_zeros_sql = (
        f"array_repeat(0D, {len(periods) - 1} - element_at(seen, -1).place)"
    )
    profile = expr(
        f"flatten(transform(seen, (own, number) -> {gap_zeros_sql} || array(own.sold))) || {trailing_zeros_sql}"
    )
    profiles = indexed_totals.groupBy("type_value").agg(
        F.sum("sold").alias("total"), sparse_entries
    )
    return profiles.withColumn("profile", profile).drop("seen"), [
        getattr(period, "year", None) for period in periods
    ]


def mine_csv(
    spark: SparkSession,
    path: str,
    output: OutputFolder,
    k_min: int = K_MIN,
    k_max: int = K_MAX,
    date_columns: Collection[str] = (),
    separator: str = ",",
) -> DataFrame:
    """Cluster the types in one CSV file by volume per period, and mine rules with one basket per row.

    Writes the inferred ``column_types``, the clusters, their yearly volumes, and the itemsets and rules. Non-numeric
    volumes count as 0 and get no quartile. Raises ``InputError`` if the type or volume column is missing.
    """
    sales_file = SalesFile(
        read_raw_csv_table(spark, path, separator), path, date_columns
    )
    sales_df = sales_file.lines()

    def publish_clusters() -> DataFrame:
        clusters = cluster_profiles(*_build_profiles(sales_df), k_min, k_max)
        output.write_all(
            column_types=sales_file.column_types(),
            cluster_volumes=label_clusters_by_volume(clusters),
        )
        return publish_code_clusters(clusters, output, "type_value")

    def publish_rules() -> None:
        baskets = sales_df.withColumn(
            "VENTES_NIVEAU", quartile_label(sales_df, "volume", SALES_LEVELS)
        )
        context_columns = baskets.drop("type_value", "period", "volume").columns
        publish_context_rules(
            baskets,
            {sales_file.type_column: "type_value"}
            | dict(zip(context_columns, context_columns)),
            output,
            "line",
        )

    clusters, _ = run_concurrently(spark, publish_clusters, publish_rules)
    header_columns = lit(sales_file.type_column).alias("type_column"), lit(
        sales_file.volume_column
    ).alias("volume_column")
    return clusters.select(
        "type_value", *header_columns, "total", "cluster_id", "k", "silhouette"
    )


def csv_mining_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
    k_min: int = K_MIN,
    k_max: int = K_MAX,
    separator: str = ",",
) -> DataFrame:
    """Cluster and mine every raw sales CSV in a folder, detecting columns by name and inferring their data types.

    Each ``source`` is a ``<source>.csv`` file, or a folder of part files with that name, in ``csv_dir`` (by default
    ``sales_files`` in the data folder). Each is processed by :func:`mine_csv` and written to a subfolder named after it.
    """
    output = OutputFolder(spark, output_dir)

    def mine_source(location: Location) -> DataFrame:
        source = location.name.rpartition(".")[0]
        clusters = mine_csv(
            spark,
            location.path,
            output.subfolder(source),
            k_min,
            k_max,
            separator=separator,
        )
        return clusters.select(lit(source).alias("source"), "*")

    locations = list_csv_entries(spark, csv_dir or f"{data_dir}/sales_files")
    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(mine_source, location) for location in locations)
        ),
    )
