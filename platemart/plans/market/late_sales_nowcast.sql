WITH postings AS (
    SELECT *, min(known_on) OVER () AS first_day, max(jour) FILTER (jour <= known_on) OVER () AS as_of
    FROM {{sale_postings}}
), seen AS MATERIALIZED (
    SELECT * FROM postings WHERE known_on <= as_of AND jour BETWEEN first_day AND as_of
), days AS (
    SELECT DISTINCT as_of - age::INT AS jour, marche, age::INT AS age
    FROM seen, range(60) AS ages(age)
    WHERE as_of - age::INT >= first_day
), figures AS (
    SELECT days.*, coalesce(sum(sign) FILTER (seen.jour = days.jour), 0)::BIGINT AS ventes,
           coalesce(sum(sign) FILTER (seen.jour <= as_of - 60 AND known_on <= seen.jour + age), 0)
               / nullif(sum(sign) FILTER (seen.jour <= as_of - 60 AND known_on <= seen.jour + 60), 0) AS completeness
    FROM days JOIN seen USING (marche)
    GROUP BY ALL
)
SELECT *, ventes / nullif(completeness, 0) AS estimate FROM figures
