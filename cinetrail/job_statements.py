"""DuckDB statements stating what the report, audit and conversion jobs return.

Each statement runs over the raw tables registered as views under their own
names. The tests compare the Spark jobs with them.
"""

from __future__ import annotations

from cinetrail.operators.integrity import KEYS, NULLABLE, REFERENCES
from cinetrail.plans.recommend import (NEXT_MOVIE_RECOMMENDATIONS_SQL, SEQUENTIAL_EXPORT_SQL,
                                       TAG_RECOMMENDATIONS_ALL_USERS_SQL, TAG_RECOMMENDATIONS_SQL)
from cinetrail.operators.genres import GENRE_PROBABILITIES_SQL
from cinetrail.operators.sequence import HISTORY_CTE, TRANSITION_PROBABILITIES_SQL
from cinetrail.schemas import RAW_SCHEMAS, TABLE_ORDER

RECS = f"recs AS ({NEXT_MOVIE_RECOMMENDATIONS_SQL})"
EXPORT = f"export AS ({SEQUENTIAL_EXPORT_SQL})"
TAG_RECS = f"tag_recs AS ({TAG_RECOMMENDATIONS_SQL})"
TAG_RECS_ALL = f"tag_recs AS ({TAG_RECOMMENDATIONS_ALL_USERS_SQL})"
PROBS = f"probs AS ({GENRE_PROBABILITIES_SQL})"

CATALOG = """
cat AS (
  SELECT movie_id, title,
         CASE WHEN regexp_matches(regexp_replace(trim(release_year), '\\.0$', ''), '^[+-]?[0-9]+$')
              THEN TRY_CAST(regexp_replace(trim(release_year), '\\.0$', '') AS INTEGER) END AS release_year
  FROM (SELECT movie_id, title, release_year,
               row_number() OVER (PARTITION BY movie_id ORDER BY title NULLS FIRST,
                                  release_year NULLS FIRST) AS pick
        FROM movies)
  WHERE pick = 1)
"""

RESULT_SUMMARY_SQL = f"""WITH {PROBS}
SELECT count(*)::BIGINT AS n_rows, count(DISTINCT user_id)::BIGINT AS n_users,
       count(DISTINCT genre_name)::BIGINT AS n_genres FROM probs"""

LABELLED = f"""{EXPORT}, {CATALOG},
labelled AS (
  SELECT e.user_id, e.candidate_movie_id AS movie_id, c.title AS movie_title, c.release_year,
         coalesce(c.title, CAST(e.candidate_movie_id AS VARCHAR)) AS movie_label, e.score, e.rank
  FROM export e LEFT JOIN cat c ON c.movie_id = e.candidate_movie_id)"""

LABEL_RECOMMENDATIONS_SQL = f"WITH {LABELLED} SELECT * FROM labelled"

USER_TOP_RECOMMENDATIONS_SQL = f"""WITH {LABELLED}
SELECT rank, movie_id, movie_label, score FROM labelled
WHERE user_id = (SELECT min(user_id) FROM labelled)"""

FIRST_USERS = """
first_users AS (SELECT DISTINCT user_id FROM recs WHERE user_id IS NOT NULL ORDER BY user_id LIMIT {n})"""

FIRST_N_USERS_SQL = f"""WITH {RECS}, {FIRST_USERS.format(n=50)}
SELECT * FROM recs WHERE user_id IN (SELECT user_id FROM first_users)"""

SCORE_RANK_MATRIX_SQL = f"""WITH {RECS}, {FIRST_USERS.format(n=50)}
SELECT user_id, {", ".join(f"avg(score) FILTER (WHERE rank = {r}) AS rank_{r}" for r in range(1, 11))}
FROM recs WHERE user_id IN (SELECT user_id FROM first_users) GROUP BY user_id"""

RANK1_LEADERBOARD_SQL = f"""WITH {RECS}
SELECT movie_id, movie_title, count(DISTINCT user_id)::BIGINT AS n_users
FROM recs WHERE rank = 1 AND movie_title IS NOT NULL
GROUP BY movie_id, movie_title ORDER BY n_users DESC, movie_id LIMIT 10"""

TOP_LABELS = f"""{RECS}, {FIRST_USERS.format(n=1000)},
r1 AS (SELECT user_id, movie_title AS movie_label FROM recs
       WHERE rank = 1 AND movie_title IS NOT NULL AND user_id IN (SELECT user_id FROM first_users)),
top_labels AS (SELECT movie_label, count(*)::BIGINT AS n FROM r1 GROUP BY movie_label
               ORDER BY n DESC, movie_label COLLATE C LIMIT 50),
kept AS (SELECT DISTINCT user_id FROM r1 WHERE movie_label IN (SELECT movie_label FROM top_labels)),
matrix AS (
  SELECT k.user_id, t.movie_label,
         (SELECT count(*) FROM r1 WHERE r1.user_id = k.user_id AND r1.movie_label = t.movie_label)::BIGINT AS n
  FROM kept k, top_labels t),
running AS (
  SELECT user_id, movie_label,
         sum(n) OVER (PARTITION BY movie_label ORDER BY user_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
                     )::BIGINT AS cum_count
  FROM matrix)"""

RANK1_TOP_LABELS_SQL = f"WITH {TOP_LABELS} SELECT movie_label, n FROM top_labels"
RANK1_INDICATOR_MATRIX_SQL = f"WITH {TOP_LABELS} SELECT user_id, movie_label, n FROM matrix"
RANK1_RUNNING_COUNTS_SQL = f"WITH {TOP_LABELS} SELECT user_id, movie_label, cum_count FROM running"
RANK1_RUNNING_LEADERS_SQL = f"""WITH {TOP_LABELS}
SELECT user_id, movie_label, cum_count,
       row_number() OVER (PARTITION BY user_id ORDER BY cum_count DESC, movie_label COLLATE C)::BIGINT
         AS position
FROM running QUALIFY position <= 10"""

GENRE_PROBABILITY_MATRIX_SQL = f"""WITH {PROBS},
u AS (SELECT DISTINCT user_id FROM probs ORDER BY user_id LIMIT 50),
g AS (SELECT DISTINCT genre_name FROM probs WHERE user_id IN (SELECT user_id FROM u))
SELECT u.user_id, g.genre_name,
       coalesce((SELECT avg(p.genre_probability) FROM probs p
                 WHERE p.user_id = u.user_id AND p.genre_name = g.genre_name), 0.0) AS probability
FROM u, g"""

TOP_GENRE = f"""{PROBS},
top AS (SELECT * FROM probs QUALIFY row_number() OVER (PARTITION BY user_id
                                   ORDER BY genre_probability DESC, genre_name COLLATE C) = 1)"""

TOP_GENRE_PER_USER_SQL = f"WITH {TOP_GENRE} SELECT user_id, genre_name, genre_count, genre_probability FROM top"
TOP_GENRE_DISTRIBUTION_SQL = f"""WITH {TOP_GENRE}
SELECT genre_name, count(DISTINCT user_id)::BIGINT AS n_users FROM top GROUP BY genre_name"""

SCORE_BY_RELEASE_YEAR_SQL = f"""WITH {TAG_RECS}
SELECT user_id, movie_id, release_year, score FROM tag_recs WHERE release_year IS NOT NULL"""

RELEASE_YEAR_HISTOGRAM_SQL = f"""WITH {TAG_RECS},
rows AS (SELECT release_year::BIGINT AS y FROM tag_recs WHERE release_year IS NOT NULL),
b AS (SELECT CASE WHEN min(y) = max(y) THEN min(y) - 0.5 ELSE min(y) END AS lo_edge,
             CASE WHEN min(y) = max(y) THEN 1.0 ELSE max(y) - min(y) END AS width,
             min(y) = max(y) AS flat, min(y) AS a, max(y) AS bb FROM rows HAVING count(*) > 0),
binned AS (
  SELECT CASE WHEN b.flat THEN 10 ELSE least((20 * (r.y - b.a)) // (b.bb - b.a), 19) END AS bin
  FROM rows r, b),
bins AS (SELECT range AS bin FROM range(20))
SELECT bins.bin::INTEGER AS bin, b.lo_edge + bins.bin * b.width / 20 AS lo,
       b.lo_edge + (bins.bin + 1) * b.width / 20 AS hi,
       (SELECT count(*) FROM binned WHERE binned.bin = bins.bin)::BIGINT AS n
FROM bins, b"""


def _compare_sql(tag_cte: str, user_filter: str) -> str:
    return f"""WITH {RECS}, {tag_cte},
a AS (SELECT user_id, coalesce(movie_title, CAST(movie_id AS VARCHAR)) AS movie, score FROM recs {user_filter}),
b AS (SELECT user_id, coalesce(movie_title, CAST(movie_id AS VARCHAR)) AS movie, score FROM tag_recs {user_filter})
SELECT coalesce(a.user_id, b.user_id) AS user_id, coalesce(a.movie, b.movie) AS movie,
       coalesce(a.score, 0.0) AS sequence_score, coalesce(b.score, 0.0) AS tag_score,
       greatest(coalesce(a.score, 0.0), coalesce(b.score, 0.0)) AS max_score
FROM a FULL OUTER JOIN b ON a.user_id IS NOT DISTINCT FROM b.user_id AND a.movie = b.movie"""


COMPARE_RECOMMENDERS_SQL = _compare_sql(TAG_RECS, "WHERE user_id = 100")
COMPARE_RECOMMENDERS_ALL_USERS_SQL = _compare_sql(TAG_RECS_ALL, "")

EXPORT_SEQUENTIAL_CSV_SQL = SEQUENTIAL_EXPORT_SQL
MATERIALIZE_TRANSITION_MODEL_SQL = TRANSITION_PROBABILITIES_SQL

RATINGS_FROM_RAW_SQL = """
SELECT userId AS user_id, movieId AS movie_id,
       CASE WHEN abs(round(TRY_CAST(rating AS DECIMAL(38,6)), 1)) < 10
            THEN round(TRY_CAST(rating AS DECIMAL(38,6)), 1)::DECIMAL(2,1) END AS rating,
       make_timestamp("timestamp" * 1000000) AS rated_at
FROM ratings"""

USER_TAGS_FROM_RAW_SQL = """
SELECT userId AS user_id, movieId AS movie_id, tag AS tag_text,
       make_timestamp("timestamp" * 1000000) AS tagged_at
FROM user_tags"""

ASSIGN_ROW_IDS_SQL = """
SELECT row_number() OVER (ORDER BY "timestamp" NULLS LAST, userId NULLS LAST, movieId NULLS LAST,
                                   rating NULLS LAST)::BIGINT AS rating_id,
       userId, movieId, rating, "timestamp"
FROM ratings"""

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS t, count(*)::BIGINT AS n FROM {t}" for t in TABLE_ORDER)

NULL_VIOLATIONS_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL)::BIGINT AS n "
    f"FROM {t}"
    for t in TABLE_ORDER for c in RAW_SCHEMAS[t].fieldNames() if (t, c) not in NULLABLE) + ") WHERE n > 0"


def _key_value(key):
    return "concat_ws('|', " + ", ".join(f'CAST("{c}" AS VARCHAR)' for c in key) + ")"


DUPLICATE_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{','.join(key)}' AS key_columns, {_key_value(key)} AS key_value, "
    f"count(*)::BIGINT AS n FROM {t} WHERE " + " AND ".join(f'"{c}" IS NOT NULL' for c in key)
    + " GROUP BY " + ", ".join(f'"{c}"' for c in key) + " HAVING count(*) > 1"
    for t, keysets in KEYS.items() for key in keysets)

ORPHAN_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{child}' AS table_name, '{ccol}' AS column_name, \"{ccol}\"::BIGINT AS value, "
    f"count(*)::BIGINT AS n FROM {child} WHERE \"{ccol}\" IS NOT NULL AND \"{ccol}\" NOT IN "
    f"(SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL) GROUP BY \"{ccol}\""
    for child, ccol, parent, pcol in REFERENCES)

DOMAIN_VIOLATIONS_SQL = """
SELECT * FROM (
  SELECT 'genome_scores' AS table_name, 'relevance_range' AS rule,
         count(*) FILTER (WHERE relevance IS NOT NULL AND (relevance < 0 OR relevance > 1))::BIGINT AS n
  FROM genome_scores
  UNION ALL
  SELECT 'ratings', 'rating_fits',
         count(*) FILTER (WHERE rating IS NOT NULL
                          AND NOT coalesce(abs(round(TRY_CAST(rating AS DECIMAL(38,6)), 1)) < 10, false))::BIGINT
  FROM ratings
  UNION ALL
  SELECT 'movies', 'year_integer',
         count(*) FILTER (WHERE release_year IS NOT NULL
                          AND NOT regexp_matches(trim(release_year), '^[+-]?[0-9]+$'))::BIGINT
  FROM movies)
WHERE n > 0"""

NORMALIZE_CATALOG_SQL = "SELECT movie_id, title, release_year FROM movies"

CASCADE_DELETE_SQL = """
SELECT 'genome_tags' AS table_name,
       count(*) FILTER (WHERE tag_id BETWEEN 1 AND 10)::BIGINT AS n_removed,
       count(*) FILTER (WHERE tag_id IS NULL OR tag_id NOT BETWEEN 1 AND 10)::BIGINT AS n_left
FROM genome_tags
UNION ALL
SELECT 'genome_scores',
       count(*) FILTER (WHERE tag_id BETWEEN 1 AND 10)::BIGINT,
       count(*) FILTER (WHERE tag_id IS NULL OR tag_id NOT BETWEEN 1 AND 10)::BIGINT
FROM genome_scores"""

STREAMING_DAILY_RATING_COUNTS_SQL = """
SELECT CAST(make_timestamp("timestamp" * 1000000) AS DATE) AS day, count(*)::BIGINT AS n_ratings,
       count(DISTINCT userId)::BIGINT AS n_users
FROM ratings GROUP BY 1"""

RATINGS_STREAM_INGEST_SQL = """
SELECT r.user_id, r.movie_id, r.rating, r.rated_at FROM (
  SELECT userId AS user_id, movieId AS movie_id,
         CASE WHEN abs(round(TRY_CAST(rating AS DECIMAL(38,6)), 1)) < 10
              THEN round(TRY_CAST(rating AS DECIMAL(38,6)), 1)::DECIMAL(2,1) END AS rating,
         make_timestamp("timestamp" * 1000000) AS rated_at
  FROM ratings) r
WHERE r.rating IS NOT NULL
  AND (r.user_id IS NULL OR r.user_id IN (SELECT user_id FROM users))
  AND (r.movie_id IS NULL OR r.movie_id IN (SELECT movie_id FROM movies))"""


# --- loading checks -----------------------------------------------------------

def _q(c: str) -> str:
    return f'"{c}"'


def _row_check_sql(t: str) -> list[str]:
    """Checks (a) and (d) of one row, as SQL predicates that are true when violated."""
    checks = [f"{_q(c)} IS NULL" for c in RAW_SCHEMAS[t].fieldNames() if (t, c) not in NULLABLE]
    if t == "genome_scores":
        checks.append("(relevance IS NOT NULL AND (relevance < 0 OR relevance > 1))")
    if t == "ratings":
        checks.append("(rating IS NOT NULL AND NOT coalesce(abs(round(TRY_CAST(rating AS DECIMAL(38,6)), 1)) < 10,"
                      " false))")
    if t == "movies":
        checks.append("(release_year IS NOT NULL AND NOT regexp_matches(trim(release_year), '^[+-]?[0-9]+$'))")
    return checks


def _key_check_sql(t: str) -> list[str]:
    out = []
    for key in KEYS.get(t, []):
        cols = ", ".join(_q(c) for c in key)
        not_null = " AND ".join(f"{_q(c)} IS NOT NULL" for c in key)
        out.append(f"({not_null} AND count(*) OVER (PARTITION BY {cols}) > 1)")
    return out


def _ref_check_sql(t: str, parent_source) -> list[str]:
    return [f"({_q(c)} IS NOT NULL AND {_q(c)} NOT IN (SELECT {p} FROM {parent_source(par)} WHERE {p} IS NOT NULL))"
            for child, c, par, p in REFERENCES if child == t]


def _load_dataset_sql() -> str:
    parts = []
    for t in TABLE_ORDER:
        checks = _row_check_sql(t) + _key_check_sql(t) + _ref_check_sql(t, lambda par: par)
        parts.append(f"SELECT '{t}' AS table_name, count(*)::BIGINT AS n_rows, "
                     f"count(*) FILTER (WHERE bad)::BIGINT AS n_bad "
                     f"FROM (SELECT ({' OR '.join(checks)}) AS bad FROM {t})")
    return ("SELECT table_name, n_rows, n_bad, bool_and(n_bad = 0) OVER () AS written FROM ("
            + " UNION ALL ".join(parts) + ")")


def _quarantine_ctes() -> tuple[list[str], list[str]]:
    """CTEs ``<table>_d`` (repeats dropped), ``_p`` (row checks passed), ``_k`` (kept), and count rows."""
    ctes, counts = [], []
    for t in TABLE_ORDER:
        cols = ", ".join(_q(c) for c in RAW_SCHEMAS[t].fieldNames())
        dedup = f"SELECT * FROM {t}" if t == "ratings" else f"SELECT DISTINCT {cols} FROM {t}"
        ctes.append(f"{t}_d AS ({dedup})")
        ctes.append(f"{t}_p AS (SELECT * FROM {t}_d WHERE NOT ({' OR '.join(_row_check_sql(t))}))")
        later = _key_check_sql(t) + _ref_check_sql(t, lambda par: f"{par}_k")
        flag = " OR ".join(later) if later else "false"
        ctes.append(f"{t}_k AS (SELECT {cols} FROM (SELECT *, ({flag}) AS bad FROM {t}_p) WHERE NOT bad)")
        counts.append(f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t})::BIGINT AS n_rows, "
                      f"((SELECT count(*) FROM {t}) - (SELECT count(*) FROM {t}_d))::BIGINT AS n_repeats, "
                      f"((SELECT count(*) FROM {t}_d) - (SELECT count(*) FROM {t}_k))::BIGINT AS n_quarantined, "
                      f"(SELECT count(*) FROM {t}_k)::BIGINT AS n_kept")
    return ctes, counts


def _load_with_quarantine_sql() -> str:
    ctes, counts = _quarantine_ctes()
    return "WITH " + ",\n".join(ctes) + "\n" + " UNION ALL ".join(counts)


LOAD_DATASET_SQL = _load_dataset_sql()
LOAD_WITH_QUARANTINE_SQL = _load_with_quarantine_sql()


# --- text cleaning ------------------------------------------------------------

def _strip_sql(col: str, passes: int = 5) -> str:
    # RE2 has no look-around: each pass removes every other '.0' of a chain such
    # as '1.0.0', so a few passes remove them all.
    expr = col
    for _ in range(passes):
        expr = f"regexp_replace({expr}, '(\\p{{Nd}})\\.0([^\\p{{Nd}}]|$)', '\\1\\2', 'g')"
    return expr


STRIP_ZERO_FRACTION_SQL = (f"SELECT movie_id, {_strip_sql('title')} AS title, "
                           f"{_strip_sql('release_year')} AS release_year FROM movies")

STRIP_ZERO_FRACTION_NAIVE_SQL = ("SELECT movie_id, replace(title, '.0', '') AS title, "
                                 "replace(release_year, '.0', '') AS release_year FROM movies")


# --- transition graph -----------------------------------------------------------

ITEM_GRAPH_COMPONENTS_SQL = "WITH RECURSIVE " + HISTORY_CTE + """,
edges AS (SELECT DISTINCT i AS u, j AS v FROM pairs WHERE i IS NOT NULL AND j IS NOT NULL
          UNION SELECT DISTINCT j, i FROM pairs WHERE i IS NOT NULL AND j IS NOT NULL),
reach(node, comp) AS (
  SELECT DISTINCT u, u FROM edges
  UNION
  SELECT e.v, r.comp FROM reach r JOIN edges e ON e.u = r.node)
SELECT node AS movie_id, min(comp) AS component FROM reach GROUP BY node
"""


# --- hold-out evaluation --------------------------------------------------------

# Inside these statements a CTE named ``ratings`` holds the training rows, so the
# recommender statements run unchanged on them.
_HOLDOUT_SPLIT = """
numbered AS (
  SELECT userId, movieId, rating, "timestamp",
         row_number() OVER (PARTITION BY userId
                            ORDER BY "timestamp", movieId NULLS LAST, rating NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY userId) AS n
  FROM ratings),
held AS (SELECT userId AS user_id, movieId AS movie_id FROM numbered
         WHERE userId IS NOT NULL AND n >= 3 AND rn = n)
"""

RECOMMENDER_HOLDOUT_EVALUATION_SQL = f"""
WITH {_HOLDOUT_SPLIT},
seq AS (
  WITH ratings AS (SELECT userId, movieId, rating, "timestamp" FROM numbered
                   WHERE NOT (userId IS NOT NULL AND n >= 3 AND rn = n))
  {NEXT_MOVIE_RECOMMENDATIONS_SQL.replace("WITH ", ", ", 1)}),
tag AS (
  WITH ratings AS (SELECT userId, movieId, rating, "timestamp" FROM numbered
                   WHERE NOT (userId IS NOT NULL AND n >= 3 AND rn = n))
  {TAG_RECOMMENDATIONS_ALL_USERS_SQL.replace("WITH ", ", ", 1)})
SELECT model, (SELECT count(*) FROM held)::BIGINT AS n_users, n_hits::BIGINT AS n_hits,
       CASE WHEN (SELECT count(*) FROM held) > 0 THEN n_hits / (SELECT count(*) FROM held) END AS hit_rate
FROM (
  SELECT 'sequential' AS model, count(*) AS n_hits FROM held h
  WHERE h.movie_id IS NOT NULL AND EXISTS (SELECT 1 FROM seq s WHERE s.user_id = h.user_id AND s.movie_id = h.movie_id)
  UNION ALL
  SELECT 'tag', count(*) FROM held h
  WHERE h.movie_id IS NOT NULL AND EXISTS (SELECT 1 FROM tag t WHERE t.user_id = h.user_id AND t.movie_id = h.movie_id))
"""



# --- full refresh -----------------------------------------------------------------

def _on_kept(statement: str, tables: list[str]) -> str:
    """Run a statement over the kept rows by shadowing the raw table names."""
    shadows = ", ".join(f"{t} AS (SELECT * FROM {t}_k)" for t in tables)
    return f"(SELECT count(*) FROM (WITH {shadows}, {statement.strip()[len('WITH '):]}))"


def _full_refresh_sql() -> str:
    from cinetrail.operators.genres import GENRE_PROBABILITIES_SQL as genre_sql
    ctes, _ = _quarantine_ctes()
    results = [
        ("sequential_recommendations", _on_kept(NEXT_MOVIE_RECOMMENDATIONS_SQL, ["ratings", "movies"])),
        ("genre_probabilities", _on_kept(genre_sql, ["ratings", "movie_genres", "genres"])),
        ("tag_recommendations", _on_kept(TAG_RECOMMENDATIONS_SQL, ["ratings", "genome_scores", "movies"])),
        ("sequential_export", _on_kept(SEQUENTIAL_EXPORT_SQL, ["ratings"])),
    ]
    return ("WITH " + ",\n".join(ctes) + "\n"
            + " UNION ALL ".join(f"SELECT '{name}' AS result, {q}::BIGINT AS n_rows" for name, q in results))


FULL_REFRESH_SQL = _full_refresh_sql()
