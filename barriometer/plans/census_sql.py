"""DuckDB SQL equivalents of the census reports, run against the silver tables."""

_NORMALIZE_NAME_SQL = (
    r"regexp_replace(upper({}), '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g')"
)
_STRIP_NUMBER_PREFIX_SQL = r"regexp_replace(distrito, '^[\s\p{Z}]*\d+\.', '')"

_MATCH_NAME_CTES = f"""
WITH merged AS (
    SELECT coddistrit, min(row_id) AS row_id, arg_min(nombre, row_id) AS nombre, arg_min(codmuni, row_id) AS codmuni
    FROM districts
    WHERE coddistrit IS NOT NULL
    GROUP BY coddistrit
), zones AS (
    SELECT *, {_NORMALIZE_NAME_SQL.format("nombre")} AS match_name FROM merged
), cleaned AS (
    SELECT *, {_NORMALIZE_NAME_SQL.format(_STRIP_NUMBER_PREFIX_SQL)} AS census_name
    FROM census_rows
    WHERE NOT regexp_matches(distrito, 'Nota:|Fuente:')
), lines AS (
    SELECT cleaned.*, coalesce(district_name, census_name) AS match_name
    FROM cleaned LEFT JOIN name_aliases USING (census_name)
)
"""

DISTRICT_POPULATION = f"""{_MATCH_NAME_CTES}
SELECT coddistrit, nombre, zones.codmuni, zones.match_name,
       count(lines.row_id) AS matches,
       min(lines.row_id) AS census_row_id,
       coalesce(try_cast(trunc(first(poblacion_2024 ORDER BY lines.row_id)) AS BIGINT), 0) AS population
FROM zones LEFT JOIN lines ON zones.match_name = lines.match_name
GROUP BY ALL
"""

UNMATCHED_NAMES = f"""{_MATCH_NAME_CTES}
SELECT 'district' AS side, row_id, codmuni, coddistrit, match_name FROM zones ANTI JOIN lines USING (match_name)
UNION ALL
SELECT 'census', row_id, codmuni, NULL, match_name FROM lines ANTI JOIN zones USING (match_name)
"""

DISTRICT_NAME_LIST = f"""
SELECT row_number() OVER (ORDER BY coddistrit NULLS LAST, nombre NULLS LAST) AS position,
       coddistrit, nombre, {_NORMALIZE_NAME_SQL.format("nombre")} AS nombre_norm
FROM (SELECT DISTINCT coddistrit, nombre FROM districts)
"""

CENSUS_CONSISTENCY = """
WITH checks AS (
    SELECT *, 'density' AS check_name, densidad_hab_km2 AS published, superficie_ha AS divisor,
           poblacion_2024 / (superficie_ha / 100) AS computed, 1e0 AS allowed
    FROM census_rows
    UNION ALL
    SELECT *, 'change', variacion_interanual, poblacion_2023, (poblacion_2024 / poblacion_2023 - 1) * 100, 1e-1
    FROM census_rows
)
SELECT row_id, check_name, distrito, published, computed
FROM checks
WHERE isfinite(published) AND isfinite(poblacion_2024) AND isfinite(divisor) AND divisor > 0
  AND abs(published - computed) > allowed
"""
