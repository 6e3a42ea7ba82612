"""Plain SQL statements of what the jobs compute, for cross-checking in another engine.

Each constant is one query over the raw tables registered as views under their
own names (movie_ratings, movies, movie_lines, rating_lines), written the
straightforward way: window functions for de-duplication, one refit per grid
value for the sweeps. They are DuckDB SQL; the test suite runs them next to the
Spark jobs and compares the results.
"""

# The current ratings: valid rows, the latest ts per (user_id, movie_id), ties to
# the higher rating.
CURRENT_RATINGS = """
v AS (
  SELECT user_id, movie_id, rating, ts FROM (
    SELECT user_id, movie_id, rating, ts,
           row_number() OVER (PARTITION BY user_id, movie_id
                              ORDER BY ts DESC, rating DESC) AS rn
    FROM movie_ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL
      AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
  ) WHERE rn = 1
)"""

# Training (before 2008-01-01 UTC) and known later rows.
TIME_HOLDOUT = CURRENT_RATINGS + """,
t AS (SELECT * FROM v WHERE ts < TIMESTAMPTZ '2008-01-01 00:00:00+00'),
later AS (SELECT * FROM v WHERE ts >= TIMESTAMPTZ '2008-01-01 00:00:00+00'),
h AS (
  SELECT * FROM later
  WHERE user_id IN (SELECT user_id FROM t) AND movie_id IN (SELECT movie_id FROM t)
)"""


def _effects(src: str, lam: str, prefix: str = "") -> str:
    """CTEs mu, bi, bu over table src at shrinkage lam (a SQL double literal)."""
    return f""",
{prefix}mu AS (SELECT avg(rating) AS mu FROM {src}),
{prefix}bi AS (
  SELECT movie_id, count(*) AS n_i,
         sum(rating - (SELECT mu FROM {prefix}mu)) / (count(*) + {lam}) AS b_i
  FROM {src} GROUP BY movie_id),
{prefix}bu AS (
  SELECT r.user_id, count(*) AS n_u,
         sum(r.rating - (SELECT mu FROM {prefix}mu) - e.b_i) / (count(*) + {lam}) AS b_u
  FROM {src} r JOIN {prefix}bi e USING (movie_id) GROUP BY r.user_id)"""


GLOBAL_MEAN_SQL = "WITH " + CURRENT_RATINGS + """
SELECT avg(rating) AS mu, count(*) AS n FROM v"""

RAW_PROFILE_SQL = """
SELECT count(*) AS n_rows, 5 AS n_columns,
       count(*) FILTER (WHERE rating = 0) AS n_zero,
       count(*) FILTER (WHERE rating IS NULL OR isnan(rating)) AS n_missing,
       count(DISTINCT movie_id) AS n_movies,
       count(DISTINCT user_id) AS n_users
FROM movie_ratings"""

RATING_DEFECTS_SQL = """
WITH full_groups AS (
  SELECT user_id, movie_id, rating, ts, ingested_at, count(*) AS copies
  FROM movie_ratings GROUP BY ALL),
four AS (
  SELECT user_id, movie_id, rating, ts, count(*) AS arrivals, sum(copies) AS copies
  FROM full_groups GROUP BY ALL),
pairs AS (
  SELECT user_id, movie_id, count(DISTINCT ts) AS n_ts FROM movie_ratings
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL GROUP BY ALL)
SELECT 'null_user' AS issue, count(*) FILTER (WHERE user_id IS NULL) AS n FROM movie_ratings
UNION ALL SELECT 'null_movie', count(*) FILTER (WHERE movie_id IS NULL) FROM movie_ratings
UNION ALL SELECT 'null_ts', count(*) FILTER (WHERE ts IS NULL) FROM movie_ratings
UNION ALL SELECT 'null_rating', count(*) FILTER (WHERE rating IS NULL) FROM movie_ratings
UNION ALL SELECT 'nan_rating', count(*) FILTER (WHERE isnan(rating)) FROM movie_ratings
UNION ALL SELECT 'off_grid_rating', count(*) FILTER (
    WHERE rating IS NOT NULL AND NOT isnan(rating)
      AND rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)) FROM movie_ratings
UNION ALL SELECT 'exact_repeat', coalesce(sum(copies) - sum(arrivals), 0) FROM four
UNION ALL SELECT 'resent', coalesce(sum(arrivals - 1), 0) FROM four
UNION ALL SELECT 'rerated', count(*) FILTER (WHERE n_ts > 1) FROM pairs
UNION ALL SELECT 'unknown_movie', count(*) FROM movie_ratings
  WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM movies)"""

CLEANED_RATINGS_SQL = """
WITH valid AS (
  SELECT * FROM movie_ratings
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL
    AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)),
ranked AS (
  SELECT user_id, movie_id, rating, ts,
         row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC) AS rn,
         count(*) OVER (PARTITION BY user_id, movie_id) AS n_versions
  FROM valid)
SELECT user_id, movie_id, rating, ts, n_versions FROM ranked WHERE rn = 1"""

ENRICHED_RATINGS_SQL = "WITH " + CURRENT_RATINGS + """
SELECT v.user_id, v.movie_id, v.rating, v.ts, m.title, m.genres
FROM v LEFT JOIN movies m USING (movie_id)"""

RATED_TITLES_SQL = "WITH " + CURRENT_RATINGS + """
SELECT d.movie_id, m.title
FROM (SELECT DISTINCT movie_id FROM v) d LEFT JOIN movies m USING (movie_id)"""

MOST_RATED_SQL = "WITH " + CURRENT_RATINGS + """,
c AS (SELECT movie_id, count(*) AS n FROM v GROUP BY movie_id HAVING count(*) > 2000)
SELECT CAST(row_number() OVER (ORDER BY n DESC, movie_id) AS INTEGER) AS rank,
       c.movie_id, m.title, c.n
FROM c LEFT JOIN movies m USING (movie_id)
ORDER BY n DESC, movie_id LIMIT 10"""

RATING_COUNTS_SQL = "WITH " + CURRENT_RATINGS + """,
c AS (SELECT rating, count(*) AS n FROM v GROUP BY rating)
SELECT CAST(row_number() OVER (ORDER BY n DESC, rating) AS INTEGER) AS rank, rating, n
FROM c ORDER BY n DESC, rating LIMIT 10"""

QQ_LINE_SQL = "WITH " + CURRENT_RATINGS + """,
q AS (SELECT quantile_cont(rating, 0.25) AS q25, quantile_cont(rating, 0.75) AS q75 FROM v)
SELECT q25, q75,
       (q75 - q25) / (0.6744897501960817 - -0.6744897501960817) AS slope,
       q25 - (q75 - q25) / (0.6744897501960817 - -0.6744897501960817)
             * -0.6744897501960817 AS intercept
FROM q"""

USER_STATS_SQL = "WITH " + CURRENT_RATINGS + """
SELECT user_id, count(*) AS n, avg(rating) AS mean_rating, stddev_samp(rating) AS sd_rating,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM v GROUP BY user_id"""

MOVIE_STATS_SQL = "WITH " + CURRENT_RATINGS + """
SELECT s.movie_id, m.title, s.n, s.mean_rating, s.sd_rating
FROM (SELECT movie_id, count(*) AS n, avg(rating) AS mean_rating,
             stddev_samp(rating) AS sd_rating FROM v GROUP BY movie_id) s
LEFT JOIN movies m USING (movie_id)"""

MOVIE_SUPPORT_BUCKETS_SQL = "WITH " + CURRENT_RATINGS + """,
c AS (SELECT movie_id, count(*) AS n FROM v GROUP BY movie_id)
SELECT CAST(floor(log2(n)) AS INTEGER) AS bucket, count(*) AS n_movies, sum(n) AS n_ratings
FROM c GROUP BY 1"""

USER_SUPPORT_BUCKETS_SQL = "WITH " + CURRENT_RATINGS + """,
c AS (SELECT user_id, count(*) AS n FROM v GROUP BY user_id)
SELECT CAST(floor(log2(n)) AS INTEGER) AS bucket, count(*) AS n_users, sum(n) AS n_ratings
FROM c GROUP BY 1"""

YEARLY_VOLUME_SQL = "WITH " + CURRENT_RATINGS + """
SELECT CAST(year(ts AT TIME ZONE 'UTC') AS INTEGER) AS year, count(*) AS n,
       count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       avg(rating) AS mean_rating
FROM v GROUP BY 1"""

YEARLY_HALF_STAR_SHARE_SQL = "WITH " + CURRENT_RATINGS + """
SELECT CAST(year(ts AT TIME ZONE 'UTC') AS INTEGER) AS year, count(*) AS n,
       count(*) FILTER (WHERE rating <> floor(rating)) AS n_half,
       count(*) FILTER (WHERE rating <> floor(rating)) / count(*) AS share
FROM v GROUP BY 1"""

DAILY_TOP_FIVE_SQL = "WITH " + CURRENT_RATINGS + """,
c AS (SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, movie_id, count(*) AS n
      FROM v GROUP BY 1, 2),
r AS (SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY n DESC, movie_id)
                       AS INTEGER) AS rank, movie_id, n FROM c)
SELECT * FROM r WHERE rank <= 5"""

UNCATALOGUED_MOVIES_SQL = "WITH " + CURRENT_RATINGS + """
SELECT movie_id, count(*) AS n, min(ts) AS first_ts, max(ts) AS last_ts
FROM v WHERE movie_id NOT IN (SELECT movie_id FROM movies) GROUP BY movie_id"""

ARRIVAL_LAG_SQL = """
WITH r AS (SELECT ts, epoch_us(ingested_at) - epoch_us(ts) AS lag FROM movie_ratings
           WHERE ts IS NOT NULL)
SELECT CAST(year(ts AT TIME ZONE 'UTC') AS INTEGER) AS year, count(*) AS n,
       count(*) FILTER (WHERE lag > 86400000000) AS n_late_day,
       count(*) FILTER (WHERE lag > 30 * 86400000000) AS n_late_30d,
       CAST(floor(max(lag) / 1000000) AS BIGINT) AS max_lag_seconds
FROM r GROUP BY 1"""

MOVIE_EFFECTS_SQL = "WITH " + CURRENT_RATINGS + _effects("v", "0.0") + """
SELECT movie_id, n_i, b_i FROM bi"""

MOVIE_EFFECTS_SHRUNK_SQL = "WITH " + CURRENT_RATINGS + _effects("v", "4.0") + """
SELECT movie_id, n_i, b_i FROM bi"""

USER_EFFECTS_SQL = "WITH " + CURRENT_RATINGS + _effects("v", "0.0") + """
SELECT user_id, n_u, b_u FROM bu"""

USER_EFFECTS_SHRUNK_SQL = "WITH " + CURRENT_RATINGS + _effects("v", "4.0") + """
SELECT user_id, n_u, b_u FROM bu"""

SHRINKAGE_SQL = "WITH " + CURRENT_RATINGS + """,
mu AS (SELECT avg(rating) AS mu FROM v)
SELECT movie_id, sum(rating - (SELECT mu FROM mu)) / count(*) AS b_raw,
       sum(rating - (SELECT mu FROM mu)) / (count(*) + 4.0) AS b_reg,
       count(*) AS n_i, sqrt(count(*)) AS sqrt_n
FROM v GROUP BY movie_id"""


def _top_effects(lam: str) -> str:
    return "WITH " + CURRENT_RATINGS + _effects("v", lam) + """
SELECT CAST(row_number() OVER (ORDER BY b_i DESC, movie_id) AS INTEGER) AS rank,
       bi.movie_id, m.title, bi.b_i, bi.n_i AS n
FROM bi LEFT JOIN movies m USING (movie_id)
ORDER BY b_i DESC, movie_id LIMIT 10"""


TOP_RAW_EFFECTS_SQL = _top_effects("0.0")
TOP_SHRUNK_EFFECTS_SQL = _top_effects("4.0")


def _scored(lam: str, prediction: str) -> str:
    return "WITH " + TIME_HOLDOUT + _effects("t", lam) + f""",
s AS (
  SELECT h.user_id, h.movie_id, h.rating, bi.b_i, bu.b_u, bi.n_i,
         {prediction} AS raw
  FROM h JOIN bi USING (movie_id) JOIN bu USING (user_id))"""


_CLAMP = "CASE WHEN raw < 0 THEN 0.0 WHEN raw > 5 THEN 5.0 ELSE raw END"
_ADDITIVE = "(SELECT mu FROM mu) + bi.b_i + bu.b_u"
_INTERACTION = "(SELECT mu FROM mu) + bi.b_i + bu.b_u - 0.3 * bu.b_u * bi.b_i"

HELDOUT_MOVIE_MODEL_SQL = _scored("0.0", "(SELECT mu FROM mu) + bi.b_i") + """
SELECT user_id, movie_id, rating, raw AS prediction FROM s"""

HELDOUT_ADDITIVE_SQL = _scored("4.0", _ADDITIVE) + """
SELECT user_id, movie_id, rating, raw AS prediction FROM s"""

HELDOUT_CLAMPED_SQL = _scored("4.0", _ADDITIVE) + f"""
SELECT user_id, movie_id, rating, raw, {_CLAMP} AS prediction FROM s"""

HELDOUT_INTERACTION_SQL = _scored("4.0", _INTERACTION) + f"""
SELECT user_id, movie_id, rating, raw, {_CLAMP} AS prediction FROM s"""

HELDOUT_RMSE_SQL = "WITH " + TIME_HOLDOUT + _effects("t", "0.0") + """,
s AS (
  SELECT l.rating, (SELECT mu FROM mu) + bi.b_i + bu.b_u AS p
  FROM later l LEFT JOIN bi USING (movie_id) LEFT JOIN bu USING (user_id))
SELECT 'known' AS scope, count(*) AS n, sqrt(avg((rating - p) ^ 2)) AS rmse
FROM s WHERE p IS NOT NULL
UNION ALL
SELECT 'all', count(*),
       CASE WHEN count(*) FILTER (WHERE p IS NULL) > 0 THEN NULL
            ELSE sqrt(avg((rating - p) ^ 2)) END
FROM s"""

KNOWN_HOLDOUT_SQL = "WITH " + TIME_HOLDOUT + """
SELECT user_id, movie_id, rating, ts FROM h"""

REPAIRED_HOLDOUT_SQL = "WITH " + TIME_HOLDOUT + """
SELECT user_id, movie_id, rating, 'train' AS side, false AS moved FROM t
UNION ALL
SELECT user_id, movie_id, rating,
       CASE WHEN known THEN 'holdout' ELSE 'train' END, NOT known
FROM (SELECT *, user_id IN (SELECT user_id FROM t)
                AND movie_id IN (SELECT movie_id FROM t) AS known FROM later)"""

ERROR_BY_SUPPORT_SQL = _scored("4.0", _ADDITIVE) + """
SELECT CAST(floor(log2(n_i)) AS INTEGER) AS bucket, count(*) AS n,
       sqrt(avg((rating - raw) ^ 2)) AS rmse, avg(rating - raw) AS mean_error
FROM s GROUP BY 1"""

WORST_MISSES_SQL = _scored("4.0", _INTERACTION) + f""",
p AS (SELECT user_id, movie_id, rating, {_CLAMP} AS prediction FROM s)
SELECT CAST(row_number() OVER (ORDER BY abs(rating - prediction) DESC, user_id, movie_id)
            AS INTEGER) AS rank,
       p.user_id, p.movie_id, m.title, p.rating, p.prediction
FROM p LEFT JOIN movies m USING (movie_id)
ORDER BY abs(rating - prediction) DESC, user_id, movie_id LIMIT 20"""

# One refit per grid value: the grid is joined to the training rows.
_LAMBDA_CURVE = "WITH " + TIME_HOLDOUT + """,
grid AS (SELECT CAST(k AS DOUBLE) / 10 AS "lambda" FROM range(30, 61) g(k)),
mu AS (SELECT avg(rating) AS mu FROM t),
bi AS (
  SELECT g."lambda", t.movie_id,
         sum(t.rating - (SELECT mu FROM mu)) / (count(*) + g."lambda") AS b_i
  FROM grid g, t GROUP BY g."lambda", t.movie_id),
bu AS (
  SELECT bi."lambda", t.user_id,
         sum(t.rating - (SELECT mu FROM mu) - bi.b_i) / (count(*) + bi."lambda") AS b_u
  FROM t JOIN bi USING (movie_id) GROUP BY bi."lambda", t.user_id),
curve AS (
  SELECT bi."lambda",
         sqrt(avg((h.rating - ((SELECT mu FROM mu) + bi.b_i + bu.b_u)) ^ 2)) AS rmse
  FROM h JOIN bi USING (movie_id) JOIN bu ON bu.user_id = h.user_id AND bu."lambda" = bi."lambda"
  GROUP BY bi."lambda")"""

LAMBDA_CURVE_SQL = _LAMBDA_CURVE + """
SELECT "lambda", rmse FROM curve"""

BEST_LAMBDA_SQL = _LAMBDA_CURVE + """
SELECT "lambda", rmse FROM curve WHERE rmse IS NOT NULL ORDER BY rmse, "lambda" LIMIT 1"""

_INTERACTION_CURVE = _LAMBDA_CURVE + """,
best AS (SELECT "lambda" FROM curve WHERE rmse IS NOT NULL ORDER BY rmse, "lambda" LIMIT 1),
cgrid AS (SELECT CAST(k AS DOUBLE) / 10 AS c FROM range(-10, 11) g(k)),
raw AS (
  SELECT h.rating, bi.b_i, bu.b_u FROM h
  JOIN bi ON bi.movie_id = h.movie_id AND bi."lambda" = (SELECT "lambda" FROM best)
  JOIN bu ON bu.user_id = h.user_id AND bu."lambda" = (SELECT "lambda" FROM best)),
ccurve AS (
  SELECT c, sqrt(avg((rating - CASE WHEN p < 0 THEN 0.0 WHEN p > 5 THEN 5.0 ELSE p END) ^ 2))
            AS rmse
  FROM (SELECT cgrid.c, raw.rating,
               (SELECT mu FROM mu) + b_i + b_u + cgrid.c * b_u * b_i AS p
        FROM raw, cgrid)
  GROUP BY c)"""

INTERACTION_CURVE_SQL = _INTERACTION_CURVE + """
SELECT c, rmse FROM ccurve"""

BEST_INTERACTION_SQL = _INTERACTION_CURVE + """
SELECT (SELECT "lambda" FROM best) AS "lambda", c, rmse FROM ccurve
WHERE rmse IS NOT NULL ORDER BY rmse, c LIMIT 1"""

# Rating feed lines that pass every rule, typed.
VALID_RATING_LINES = """
rl AS (
  SELECT line_id, batch_id, string_split(regexp_replace(line, '\\r$', ''), '::') AS f
  FROM rating_lines),
rp AS (
  SELECT line_id, batch_id, len(f) AS k, trim(f[1]) AS u, trim(f[2]) AS m,
         trim(f[3]) AS r, trim(f[4]) AS t FROM rl),
lines AS (
  SELECT line_id, batch_id, CAST(u AS BIGINT) AS user_id, CAST(m AS BIGINT) AS movie_id,
         CAST(r AS DOUBLE) AS rating, to_timestamp(CAST(t AS BIGINT)) AS ts
  FROM rp
  WHERE k = 4
    AND regexp_full_match(u, '[0-9]+') AND TRY_CAST(u AS BIGINT) > 0
    AND regexp_full_match(m, '[0-9]+') AND TRY_CAST(m AS BIGINT) > 0
    AND regexp_full_match(r, '[0-9]+(\\.[0-9]+)?')
    AND TRY_CAST(r AS DOUBLE) IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
    AND regexp_full_match(t, '[0-9]+') AND TRY_CAST(t AS BIGINT) < 4102444800)"""

# Catalog change lines split by the three-field rule, with a usable id.
VALID_MOVIE_LINES = """
mc AS (
  SELECT line_id, batch_id,
         regexp_replace(regexp_replace(line, '^\\x{FEFF}', ''), '\\r$', '') AS s
  FROM movie_lines),
ma AS (SELECT *, strpos(s, '::') AS p1 FROM mc),
mb AS (
  SELECT line_id, batch_id,
         CASE WHEN p1 = 0 THEN s ELSE substr(s, 1, p1 - 1) END AS f1,
         CASE WHEN p1 = 0 THEN NULL ELSE substr(s, p1 + 2) END AS rest
  FROM ma),
md AS (SELECT *, strpos(rest, '::') AS p2 FROM mb),
changes AS (
  SELECT line_id, batch_id, CAST(trim(f1) AS BIGINT) AS movie_id,
         coalesce(CASE WHEN p2 = 0 THEN rest ELSE substr(rest, 1, p2 - 1) END, '') AS title,
         coalesce(CASE WHEN p2 = 0 THEN '' ELSE substr(rest, p2 + 2) END, '') AS genres
  FROM md
  WHERE regexp_full_match(trim(f1), '[0-9]+') AND TRY_CAST(trim(f1) AS BIGINT) > 0)"""

TYPED_RATING_LINES_SQL = "WITH " + VALID_RATING_LINES + """
SELECT * FROM lines"""

CATALOG_CHANGES_SQL = "WITH " + VALID_MOVIE_LINES + """
SELECT * FROM changes"""

MERGED_CATALOG_SQL = "WITH " + VALID_MOVIE_LINES + """,
newest AS (
  SELECT movie_id, title, genres FROM (
    SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY batch_id DESC, line_id DESC)
              AS rn FROM changes) WHERE rn = 1)
SELECT movie_id, title, genres, true AS updated FROM newest
UNION ALL
SELECT movie_id, title, genres, false FROM movies
WHERE movie_id NOT IN (SELECT movie_id FROM newest)"""

CATALOG_VERSIONS_SQL = "WITH " + VALID_MOVIE_LINES + """,
states AS (
  SELECT movie_id, title, genres, CAST(NULL AS INT) AS batch_id FROM movies
  UNION ALL
  SELECT movie_id, title, genres, batch_id FROM changes
  WHERE line_id IN (SELECT max(line_id) FROM changes GROUP BY movie_id, batch_id)),
told AS (
  SELECT *, row_number() OVER w AS k, lag(title) OVER w AS old_title, lag(genres) OVER w AS old_genres
  FROM states WINDOW w AS (PARTITION BY movie_id ORDER BY batch_id NULLS FIRST))
SELECT movie_id, CAST(row_number() OVER w AS INT) AS version, title, genres, batch_id AS from_batch,
       lead(batch_id) OVER w AS to_batch
FROM told
WHERE k = 1 OR title IS DISTINCT FROM old_title OR genres IS DISTINCT FROM old_genres
WINDOW w AS (PARTITION BY movie_id ORDER BY batch_id NULLS FIRST)"""

MERGED_RATINGS = VALID_RATING_LINES + """,
cand AS (
  SELECT user_id, movie_id, rating, ts, false AS from_feed FROM movie_ratings
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL
    AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
  UNION ALL
  SELECT user_id, movie_id, rating, ts, true FROM lines),
merged AS (
  SELECT user_id, movie_id, rating, ts, from_feed FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                                 ORDER BY ts DESC, rating DESC, from_feed DESC) AS rn
    FROM cand) WHERE rn = 1)"""

MERGED_RATINGS_SQL = "WITH " + MERGED_RATINGS + """
SELECT * FROM merged"""

MERGED_MOVIE_EFFECTS_SQL = "WITH " + MERGED_RATINGS + """,
mu AS (SELECT avg(rating) AS mu FROM merged)
SELECT movie_id, count(*) AS n_i, sum(rating - (SELECT mu FROM mu)) / (count(*) + 4.0) AS b_i
FROM merged GROUP BY movie_id"""

FEED_COLD_START_SQL = "WITH " + CURRENT_RATINGS + "," + VALID_RATING_LINES + """
SELECT batch_id, count(*) AS n_lines,
       count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM v)) AS n_new_user,
       count(*) FILTER (WHERE movie_id NOT IN (SELECT movie_id FROM v)) AS n_new_movie,
       count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM v)
                          AND movie_id NOT IN (SELECT movie_id FROM v)) AS n_both
FROM lines GROUP BY batch_id"""

FEED_SCORES_SQL = "WITH " + CURRENT_RATINGS + _effects("v", "4.0") + "," + VALID_RATING_LINES + """,
s AS (
  SELECT l.line_id, l.user_id, l.movie_id, l.rating,
         (SELECT mu FROM mu) + bi.b_i + bu.b_u - 0.3 * bu.b_u * bi.b_i AS raw
  FROM lines l LEFT JOIN bi USING (movie_id) LEFT JOIN bu USING (user_id))
SELECT line_id, user_id, movie_id, rating,
       CASE WHEN raw < 0 THEN 0.0 WHEN raw > 5 THEN 5.0 ELSE raw END AS prediction
FROM s"""

RATING_STRATA_SQL = "WITH " + CURRENT_RATINGS + """,
q AS (SELECT list_sort(list_distinct(quantile_cont(rating, [0.0, 0.25, 0.5, 0.75, 1.0])))
             AS b FROM v),
s AS (
  SELECT CAST(len(list_filter(list_slice(q.b, 2, len(q.b) - 1), lambda x: x < v.rating))
              AS INTEGER) AS stratum, q.b
  FROM v, q)
SELECT stratum,
       CASE WHEN len(any_value(b)) = 1 THEN any_value(b)[1] ELSE any_value(b)[stratum + 1] END
           AS lower,
       CASE WHEN len(any_value(b)) = 1 THEN any_value(b)[1] ELSE any_value(b)[stratum + 2] END
           AS upper,
       count(*) AS n, CAST((count(*) + 9) // 10 AS BIGINT) AS quota
FROM s GROUP BY stratum"""

# Final states of the streaming jobs once every row has arrived.
DAILY_COUNTS_FINAL_SQL = """
WITH d AS (
  SELECT DISTINCT user_id, movie_id, rating, ts, ingested_at FROM movie_ratings
  WHERE ts IS NOT NULL AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)),
x AS (
  SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, rating,
         epoch_us(ingested_at) < epoch_us(ts) - epoch_us(ts) % 86400000000
                                 + 4 * 86400000000 AS on_time
  FROM d)
SELECT day, count(*) FILTER (WHERE on_time) AS n,
       avg(rating) FILTER (WHERE on_time) AS mean_rating,
       count(*) FILTER (WHERE NOT on_time) AS n_dropped_late
FROM x GROUP BY day HAVING count(*) FILTER (WHERE on_time) > 0"""

HOURLY_ARRIVALS_FINAL_SQL = """
SELECT to_timestamp(floor(epoch(ingested_at) / 3600) * 3600) AS hour,
       count(*) AS n_rows,
       count(*) FILTER (WHERE ts IS NULL) AS n_null_ts,
       count(*) FILTER (WHERE ts IS NOT NULL
                          AND epoch_us(ingested_at) - epoch_us(ts) > 86400000000) AS n_late,
       count(*) FILTER (WHERE rating IS NULL OR isnan(rating)
           OR rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0))
           AS n_invalid_rating
FROM movie_ratings GROUP BY 1"""

DISTINCT_RATINGS_FINAL_SQL = """
SELECT user_id, movie_id, rating, ts, min(ingested_at) AS ingested_at, count(*) AS copies
FROM movie_ratings GROUP BY user_id, movie_id, rating, ts"""

LATEST_RATINGS_FINAL_SQL = "WITH " + CURRENT_RATINGS + """
SELECT user_id, movie_id, rating, ts FROM v"""

INGESTED_LINES_FINAL_SQL = "WITH " + MERGED_RATINGS + """
SELECT user_id, movie_id, rating, ts FROM merged"""

TEMPORAL_STEPS_SQL = _INTERACTION_CURVE + _effects("t", "0.0", "z") + """,
s0 AS (SELECT h.rating, zbi.b_i, zbu.b_u FROM h JOIN zbi USING (movie_id)
       JOIN zbu USING (user_id))
SELECT 1 AS step, 'Just the average' AS method,
       sqrt(avg((rating - (SELECT mu FROM zmu)) ^ 2)) AS rmse FROM s0
UNION ALL SELECT 2, 'Movie Effect Model',
       sqrt(avg((rating - (SELECT mu FROM zmu) - b_i) ^ 2)) FROM s0
UNION ALL SELECT 3, 'Movie + User Effects Model',
       sqrt(avg((rating - (SELECT mu FROM zmu) - b_i - b_u) ^ 2)) FROM s0
UNION ALL SELECT 4, 'Regularized bi + bu Model', rmse FROM curve WHERE "lambda" = 4.0
UNION ALL SELECT 5, 'Regularized bi + bu, Best lambda', (SELECT min(rmse) FROM curve)
UNION ALL SELECT 6, 'After Filtering Outlayer', rmse FROM ccurve WHERE c = 0.0
UNION ALL SELECT 7, 'After Optimizing mutual weight', (SELECT min(rmse) FROM ccurve)"""

# The same rules applied to the lines read back from plain text files.
TEXT_RATINGS_SQL = "WITH " + VALID_RATING_LINES + """
SELECT user_id, movie_id, rating, ts FROM lines"""

TEXT_MOVIES_SQL = "WITH " + VALID_MOVIE_LINES + """
SELECT movie_id, title, genres FROM changes"""

# Each user's valid events, a new session after a gap of more than an hour.
RATING_SESSIONS_SQL = """
WITH events AS (
  SELECT DISTINCT user_id, movie_id, ts, rating FROM movie_ratings
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL
    AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)),
marked AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER u > INTERVAL 1 HOUR THEN 1 ELSE 0 END AS starts
  FROM events WINDOW u AS (PARTITION BY user_id ORDER BY ts, movie_id, rating)),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY ts, movie_id, rating) AS session FROM marked)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_ratings,
       epoch(max(ts)) - epoch(min(ts)) AS duration_seconds, avg(rating) AS mean_rating
FROM numbered GROUP BY user_id, session"""

_RELEASE_YEAR = r"TRY_CAST(regexp_extract(title, '\(([0-9]{4})\) *$', 1) AS INTEGER)"

MOVIE_YEARS_SQL = "WITH " + CURRENT_RATINGS + f"""
SELECT movie_id, CAST(year(ts) AS INTEGER) AS year, count(*) AS n, avg(rating) AS mean_rating,
       any_value(CAST(year(ts) AS INTEGER) - {_RELEASE_YEAR}) AS years_since_release
FROM v LEFT JOIN movies USING (movie_id) GROUP BY 1, 2"""

_RESIDUALS = "WITH " + CURRENT_RATINGS + _effects("v", "4.0") + """,
s AS (
  SELECT v.*, v.rating - (SELECT mu FROM mu) - b_i - b_u AS residual
  FROM v JOIN bi USING (movie_id) JOIN bu USING (user_id))"""

GENRE_TASTE_SQL = _RESIDUALS + """,
g AS (
  SELECT DISTINCT movie_id, lower(trim(name)) AS genre
  FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS name FROM movies))
SELECT user_id, genre, count(*) AS n, avg(rating) AS mean_rating,
       sum(residual) / (count(*) + 4) AS taste
FROM s JOIN g USING (movie_id)
WHERE genre NOT IN ('', '(no genres listed)') GROUP BY ALL"""

EXPLAINED_SHARES_SQL = _RESIDUALS + f""",
r AS (
  SELECT s.*, year(ts) AS rating_year, genres, {_RELEASE_YEAR} AS release_year
  FROM s LEFT JOIN movies USING (movie_id))
""" + " UNION ALL ".join(f"""
SELECT '{name}' AS variable, count(DISTINCT {name}) + max(CAST({name} IS NULL AS INTEGER)) AS n_values,
       var_pop(m) / nullif(var_pop(rating), 0) AS of_rating,
       var_pop(e) / nullif(var_pop(residual), 0) AS of_residual
FROM (SELECT *, avg(rating) OVER w AS m, avg(residual) OVER w AS e FROM r WINDOW w AS (PARTITION BY {name}))
""" for name in ("user_id", "movie_id", "rating_year", "genres", "release_year"))

MERGED_FILMS_SQL = "WITH " + CURRENT_RATINGS + """,
listed AS (
  SELECT movie_id, lower(regexp_replace(trim(title), ' +', ' ', 'g')) AS film,
         (SELECT count(*) FROM v WHERE v.movie_id = movies.movie_id) AS n
  FROM movies),
kept AS (
  SELECT movie_id, first_value(movie_id) OVER (PARTITION BY film ORDER BY n DESC, movie_id) AS kept_id
  FROM listed WHERE film <> ''),
moved AS (
  SELECT user_id, coalesce(kept_id, v.movie_id) AS movie_id, rating, ts
  FROM v LEFT JOIN kept USING (movie_id))
SELECT user_id, movie_id, arg_max(rating, (ts, rating)) AS rating, max(ts) AS ts, count(*) AS n_merged
FROM moved GROUP BY user_id, movie_id"""

# The ten best unrated catalog movies of each user of table src, by a score over the
# effects bi and bu; scores equal at nine decimals go to the lower movie_id.
_MODEL_SCORE = "least(5.0, greatest(0.0, (SELECT mu FROM mu) + b_i + b_u - 0.3 * b_u * b_i))"


def _ten_best(name: str, src: str, score: str, users: str = "bu") -> str:
    return f""",
{name} AS (
  SELECT user_id, CAST(rank AS INTEGER) AS rank, movie_id, score FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id) AS rank
    FROM (SELECT user_id, movie_id, {score} AS score FROM {users}, bi
          WHERE movie_id IN (SELECT movie_id FROM movies)) s
    ANTI JOIN {src} USING (user_id, movie_id)) WHERE rank <= 10)"""


BEST_UNRATED_SQL = "WITH " + CURRENT_RATINGS + _effects("v", "4.0") + _ten_best("best", "v", _MODEL_SCORE) + """
SELECT * FROM best"""

RECOMMENDATION_HITS_SQL = ("WITH " + CURRENT_RATINGS + """,
t AS (
  SELECT user_id, movie_id, rating FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC) AS rn
    FROM movie_ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND ts < TIMESTAMPTZ '2008-01-01 00:00:00+00'
      AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)) WHERE rn = 1)"""
    + _effects("t", "4.0") + """,
readers AS (
  SELECT * FROM bu WHERE user_id IN (
    SELECT user_id FROM v WHERE ts >= TIMESTAMPTZ '2008-01-01 00:00:00+00'))"""
    + _ten_best("by_model", "t", _MODEL_SCORE, "readers") + _ten_best("by_count", "t", "n_i", "readers") + """,
both_ways AS (SELECT 'model' AS method, * FROM by_model UNION ALL SELECT 'most rated', * FROM by_count)
SELECT method, (SELECT count(*) FROM readers) AS n_users, count(*) AS n_recommended, count(rating) AS n_hits,
       count(rating) / count(*) AS hit_share, avg(rating) AS mean_rating
FROM both_ways LEFT JOIN v USING (user_id, movie_id) GROUP BY method""")

# What each feed batch changes: the state after a batch is the latest rating per pair
# of the history and all batches up to it.
FEED_LOG_SQL = "WITH " + CURRENT_RATINGS + "," + VALID_RATING_LINES + """,
batches AS (SELECT DISTINCT batch_id AS b FROM rating_lines),
events AS (
  SELECT user_id, movie_id, rating, ts, -1 AS batch_id FROM v
  UNION ALL SELECT user_id, movie_id, rating, ts, batch_id FROM lines),
states AS (
  SELECT b, user_id, movie_id, max(batch_id < b) AS known,
         max((ts, rating)) AS after, max((ts, rating)) FILTER (WHERE batch_id < b) AS before
  FROM batches JOIN events ON batch_id <= b GROUP BY b, user_id, movie_id)
SELECT b AS batch_id, (SELECT count(*) FROM rating_lines WHERE batch_id = b) AS n_lines,
       (SELECT count(*) FROM rating_lines WHERE batch_id = b)
         - (SELECT count(*) FROM lines WHERE batch_id = b) AS n_invalid,
       count(*) FILTER (WHERE NOT known) AS n_added,
       count(*) FILTER (WHERE known AND after != before) AS n_replaced, count(*) AS n_ratings
FROM states GROUP BY b"""

REFIT_BENEFIT_SQL = "WITH " + CURRENT_RATINGS + "," + VALID_RATING_LINES + """,
events AS (
  SELECT user_id, movie_id, rating, ts, -1 AS batch_id FROM movie_ratings
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL
    AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
  UNION ALL SELECT user_id, movie_id, rating, ts, batch_id FROM lines),
fresh AS (
  SELECT user_id, movie_id, rating, min(batch_id) AS b FROM events GROUP BY user_id, movie_id, rating, ts
  HAVING min(batch_id) >= 0 AND user_id IN (SELECT user_id FROM v) AND movie_id IN (SELECT movie_id FROM v)),
models AS (SELECT DISTINCT b FROM fresh UNION SELECT 0),
known AS (
  SELECT b, user_id, movie_id, max((ts, rating)) AS w FROM models JOIN events ON batch_id < b
  GROUP BY b, user_id, movie_id),
r AS (SELECT b, user_id, movie_id, w[2] AS rating FROM known),
m AS (SELECT b, avg(rating) AS mu FROM r GROUP BY b),
i AS (SELECT b, movie_id, sum(rating - mu) / (count(*) + 4.0) AS b_i FROM r JOIN m USING (b) GROUP BY b, movie_id),
u AS (
  SELECT b, user_id, sum(rating - mu - b_i) / (count(*) + 4.0) AS b_u
  FROM r JOIN m USING (b) JOIN i USING (b, movie_id) GROUP BY b, user_id),
p AS (
  SELECT f.b, model.b AS model, pow(f.rating - least(5.0, greatest(0.0, mu + b_i + b_u - 0.3 * b_u * b_i)), 2) AS e
  FROM fresh f JOIN models model ON model.b IN (0, f.b) JOIN m ON m.b = model.b
  JOIN i ON i.b = model.b AND i.movie_id = f.movie_id JOIN u ON u.b = model.b AND u.user_id = f.user_id)
SELECT b AS batch_id, count(*) FILTER (WHERE model = 0) AS n,
       sqrt(avg(e) FILTER (WHERE model = 0)) AS rmse_frozen, sqrt(avg(e) FILTER (WHERE model = b)) AS rmse_refit
FROM p GROUP BY b"""

# Every pair of movies with a user in common, compared by the users' deviations from their means.
SIMILAR_MOVIES_SQL = "WITH " + CURRENT_RATINGS + """,
dev AS (SELECT user_id, movie_id, rating - avg(rating) OVER (PARTITION BY user_id) AS d FROM v),
norms AS (SELECT movie_id, sum(d * d) AS q FROM dev GROUP BY movie_id),
pairs AS (
  SELECT a.movie_id, b.movie_id AS similar_id, count(*) AS n_common, sum(a.d * b.d) AS dot
  FROM dev a JOIN dev b ON a.user_id = b.user_id AND a.movie_id != b.movie_id
  GROUP BY a.movie_id, b.movie_id),
scored AS (
  SELECT p.movie_id, similar_id, n_common,
         round(n_common / (n_common + 4.0) * dot / sqrt(x.q * y.q), 9) AS similarity
  FROM pairs p JOIN norms x ON x.movie_id = p.movie_id JOIN norms y ON y.movie_id = similar_id
  WHERE x.q * y.q > 0),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, similar_id) AS rank
  FROM scored WHERE similarity > 0)
SELECT movie_id, CAST(rank AS INT) AS rank, similar_id, similarity, n_common FROM ranked WHERE rank <= 10"""

RETENTION_SQL = """
WITH e AS (
  SELECT DISTINCT user_id, CAST(date_trunc('month', ts AT TIME ZONE 'UTC') AS DATE) AS month FROM movie_ratings
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND ts >= TIMESTAMPTZ '1996-01-01 00:00:00+00'
    AND rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)),
c AS (SELECT user_id, min(month) AS cohort FROM e GROUP BY user_id),
s AS (SELECT cohort, count(*) AS n_users FROM c GROUP BY cohort)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since, n_users,
       count(*) AS n_active, count(*) / n_users AS share
FROM e JOIN c USING (user_id) JOIN s USING (cohort) GROUP BY cohort, month, n_users"""

GENRE_PRIOR_SCORES_SQL = "WITH " + CURRENT_RATINGS + "," + VALID_RATING_LINES + f""",
catalog AS ({MERGED_CATALOG_SQL}),
g AS (
  SELECT DISTINCT movie_id, lower(trim(name)) AS genre
  FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS name FROM catalog)
  WHERE lower(trim(name)) NOT IN ('', '(no genres listed)')),
mu AS (SELECT avg(rating) AS mu FROM v),
of_genre AS (
  SELECT genre, sum(rating - (SELECT mu FROM mu)) / (count(*) + 4) AS effect
  FROM v JOIN g USING (movie_id) GROUP BY genre),
priors AS (SELECT movie_id, avg(coalesce(effect, 0)) AS prior FROM g LEFT JOIN of_genre USING (genre) GROUP BY movie_id),
rated AS (SELECT movie_id, count(*) AS n_i, sum(rating - (SELECT mu FROM mu)) AS s FROM v GROUP BY movie_id),
bi AS (
  SELECT movie_id, coalesce(n_i, 0) AS n_i, (coalesce(s, 0) + 4 * coalesce(prior, 0)) / (coalesce(n_i, 0) + 4) AS b_i
  FROM rated FULL JOIN priors USING (movie_id)),
bu AS (
  SELECT user_id, count(*) AS n_u, sum(rating - (SELECT mu FROM mu) - b_i) / (count(*) + 4) AS b_u
  FROM v JOIN bi USING (movie_id) GROUP BY user_id),
s AS (
  SELECT line_id, user_id, movie_id, rating, coalesce(n_i, 0) AS n_i, coalesce(n_u, 0) AS n_u,
         coalesce(b_i, 0) AS b_i, coalesce(b_u, 0) AS b_u
  FROM lines LEFT JOIN bi USING (movie_id) LEFT JOIN bu USING (user_id))
SELECT line_id, user_id, movie_id, rating, n_i, n_u, {_MODEL_SCORE} AS prediction FROM s"""

ERROR_RANGES_SQL = "WITH " + CURRENT_RATINGS + """,
t AS (SELECT * FROM v WHERE ts < TIMESTAMPTZ '2007-01-01 00:00:00+00')""" + _effects("t", "4.0") + f""",
p AS (
  SELECT user_id, movie_id, rating, ts, floor(log2(n_i)) AS support, {_MODEL_SCORE} AS prediction
  FROM v JOIN bi USING (movie_id) JOIN bu USING (user_id) WHERE ts >= TIMESTAMPTZ '2007-01-01 00:00:00+00'),
q AS (
  SELECT support, quantile_cont(rating - prediction, 0.1) AS q10, quantile_cont(rating - prediction, 0.9) AS q90
  FROM p WHERE ts < TIMESTAMPTZ '2008-01-01 00:00:00+00' GROUP BY support)
SELECT user_id, movie_id, rating, prediction, prediction + q10 AS lower, prediction + q90 AS upper
FROM p LEFT JOIN q USING (support) WHERE ts >= TIMESTAMPTZ '2008-01-01 00:00:00+00'"""
