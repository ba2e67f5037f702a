"""Independent SQL of the batch statistics, for DuckDB over the raw tables.

Each constant is one query, written independently of the Spark code, over
views named after the raw tables (``weather_files`` and so on). The tests run
them in DuckDB and compare the results with the Spark jobs.
"""

# The export lines in the lenient dialect: split at commas, \N and absent
# fields null, measures null unless they match the number syntax once outer
# characters up to U+0020 are stripped.
LENIENT_ROWS_SQL = r"""
WITH split_lines AS (
  SELECT path, line_no, string_split(line, ',') AS p FROM weather_files
), stripped AS (
  SELECT path, line_no,
         CASE WHEN p[1] = '\N' THEN NULL ELSE p[1] END AS date,
         CASE WHEN p[2] = '\N' THEN NULL ELSE p[2] END AS location,
         regexp_replace(p[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t3,
         regexp_replace(p[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t4,
         regexp_replace(p[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t5
  FROM split_lines
)
SELECT path, line_no, date, location,
  CASE WHEN regexp_full_match(t3, '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?)')
       THEN CAST(regexp_replace(t3, '[dDfF]$', '') AS DOUBLE) END AS min_temp,
  CASE WHEN regexp_full_match(t4, '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?)')
       THEN CAST(regexp_replace(t4, '[dDfF]$', '') AS DOUBLE) END AS max_temp,
  CASE WHEN regexp_full_match(t5, '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?)')
       THEN CAST(regexp_replace(t5, '[dDfF]$', '') AS DOUBLE) END AS rainfall
FROM stripped
"""

DELIMITED_SCAN_SQL = f"SELECT date, location, min_temp, max_temp, rainfall FROM ({LENIENT_ROWS_SQL}) rows_"

COMPLETE_ROWS_SQL = f"""
SELECT date, location, min_temp, max_temp, rainfall FROM ({LENIENT_ROWS_SQL}) rows_
WHERE min_temp IS NOT NULL AND max_temp IS NOT NULL AND rainfall IS NOT NULL
"""

WITH_YEAR_SQL = f"SELECT substr(date, 1, 4) AS year, location, min_temp, max_temp, rainfall FROM ({COMPLETE_ROWS_SQL}) c"

YEARLY_TOTALS_SQL = f"""
SELECT year, location, sum(min_temp) AS sum_min_temp, sum(max_temp) AS sum_max_temp,
       sum(rainfall) AS sum_rainfall, count(*) AS n
FROM ({WITH_YEAR_SQL}) y GROUP BY year, location
"""

YEARLY_MEANS_SQL = f"""
SELECT year, location, avg(min_temp) AS avg_min_temp, avg(max_temp) AS avg_max_temp,
       avg(rainfall) AS avg_rainfall
FROM ({WITH_YEAR_SQL}) y GROUP BY year, location
"""

MONTHLY_STATS_SQL = f"""
SELECT substr(date, 1, 7) AS month, location, avg(min_temp) AS avg_min_temp,
       avg(max_temp) AS avg_max_temp, avg(rainfall) AS avg_rainfall, count(*) AS n
FROM ({COMPLETE_ROWS_SQL}) c GROUP BY 1, 2
"""

YEARLY_EXTREMES_SQL = f"""
SELECT year, location,
       min(CASE WHEN NOT isnan(min_temp) THEN min_temp END) AS lowest_min_temp,
       max(CASE WHEN NOT isnan(max_temp) THEN max_temp END) AS highest_max_temp,
       max(CASE WHEN NOT isnan(rainfall) THEN rainfall END) AS max_rainfall
FROM ({WITH_YEAR_SQL}) y GROUP BY year, location
"""

YEARLY_STATS_ROLLUP_SQL = f"""
SELECT 'year_location' AS level, year, location, avg(min_temp) AS avg_min_temp,
       avg(max_temp) AS avg_max_temp, avg(rainfall) AS avg_rainfall, count(*) AS n
FROM ({WITH_YEAR_SQL}) y GROUP BY year, location
UNION ALL
SELECT 'year', year, NULL, avg(min_temp), avg(max_temp), avg(rainfall), count(*)
FROM ({WITH_YEAR_SQL}) y GROUP BY year
UNION ALL
SELECT 'all', NULL, NULL, avg(min_temp), avg(max_temp), avg(rainfall), count(*)
FROM ({WITH_YEAR_SQL}) y
"""

STATION_RANKINGS_SQL = f"""
SELECT year, rank, location, avg_max_temp FROM (
  SELECT year, location, avg_max_temp,
         CAST(row_number() OVER (PARTITION BY year ORDER BY avg_max_temp DESC, location) AS INTEGER) AS rank
  FROM (SELECT year, location, avg(max_temp) AS avg_max_temp FROM ({WITH_YEAR_SQL}) y
        WHERE year IS NOT NULL AND location IS NOT NULL GROUP BY year, location) m
  WHERE NOT isnan(avg_max_temp)
) r WHERE rank <= 5
"""

YEAR_OVER_YEAR_CHANGE_SQL = f"""
WITH m AS (
  SELECT year, location, avg(min_temp) AS a1, avg(max_temp) AS a2, avg(rainfall) AS a3
  FROM ({WITH_YEAR_SQL}) y WHERE regexp_full_match(year, '[0-9]{{4}}') GROUP BY year, location
)
SELECT cur.location, cur.year, cur.a1 - prev.a1 AS delta_min_temp,
       cur.a2 - prev.a2 AS delta_max_temp, cur.a3 - prev.a3 AS delta_rainfall
FROM m cur JOIN m prev
  ON cur.location = prev.location AND CAST(cur.year AS INTEGER) = CAST(prev.year AS INTEGER) + 1
"""

MISSING_RATES_SQL = r"""
WITH f AS (
  SELECT string_split(line, ',') AS p FROM weather_files
), s AS (
  SELECT regexp_replace(p[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f1,
         regexp_replace(p[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f2,
         regexp_replace(p[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f3,
         regexp_replace(p[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f4,
         regexp_replace(p[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f5
  FROM f WHERE len(p) >= 5
)
SELECT substr(f1, 1, 4) AS year, f2 AS location, count(*) AS lines,
       avg(CASE WHEN f3 = 'NA' THEN 1.0 ELSE 0.0 END) AS na_min_temp,
       avg(CASE WHEN f4 = 'NA' THEN 1.0 ELSE 0.0 END) AS na_max_temp,
       avg(CASE WHEN f5 = 'NA' THEN 1.0 ELSE 0.0 END) AS na_rainfall
FROM s GROUP BY 1, 2
"""

OFFSET_LAG_SQL = """
SELECT *, end_offset - committed_offset AS lag
FROM (
  SELECT c.group_id, c.topic, c."partition", c.commit_time, c.committed_offset, max(t."offset") + 1 AS end_offset
  FROM consumer_offsets c
  LEFT JOIN weather_topic t ON t.topic = c.topic AND t."partition" = c."partition" AND t."timestamp" <= c.commit_time
  GROUP BY 1, 2, 3, 4, 5
)
"""
