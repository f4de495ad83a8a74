WITH entries AS (
    SELECT 'type_codes' AS lookup_name, entry_id, segment, sous_segment FROM type_codes
    UNION ALL
    SELECT 'brand_models', entry_id, segment, sous_segment FROM brand_models
), texts AS (
    SELECT lookup_name, nullif(upper(trim(COLUMNS('segment'), E' \t\n\r')), '') FROM entries
), shares AS (
    SELECT lookup_name,
           coalesce(avg(regexp_matches(COLUMNS('(.*segment)'),
               '^(SUV|HATCH|BERL|PICK|BREAK|MONO|CROSS|COUPE|CABRIO|ROAD|FOURG|VAN|BUS|CAMION|TRACT|QUAD|MOTO|AUTRE)'
           )::INT), 0) AS '\1_broad',
           coalesce(avg(contains(COLUMNS('(.*segment)'), '-')::INT), 0) AS '\1_detail'
    FROM texts
    GROUP BY 1
), verdicts AS (
    SELECT lookup_name,
           round(segment_detail - sous_segment_detail, 12) > 0.2 AND sous_segment_broad >= segment_broad
           OR round(sous_segment_broad - segment_broad, 12) > 0.25 AS swapped
    FROM shares
)
SELECT lookup_name, entry_id,
       if(swapped, entries.sous_segment, entries.segment) AS segment,
       if(swapped, entries.segment, entries.sous_segment) AS sous_segment,
       swapped
FROM entries JOIN verdicts USING (lookup_name)
