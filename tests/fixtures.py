"""A small hand-checked data set in the raw table layout, plus brute-force models."""

from collections import defaultdict

from cinetrail.schemas import RAW_SCHEMAS

USERS = [(1,), (2,), (3,), (4,), (5,), (1001,)]
MOVIES = [(10, "Alpha", "1995"), (20, "Beta", "2000"), (30, "Gamma", None), (40, "Delta", "2010"),
          (50, "Alpha", "2015")]
GENRES = [(1, "Action"), (2, "Comedy"), (3, "Drama")]
MOVIE_GENRES = [(10, 1), (10, 2), (20, 2), (30, 3), (40, 1), (40, 3)]
GENOME_TAGS = [(1, "dark"), (2, "funny"), (3, "slow")]
GENOME_SCORES = [(10, 1, 0.875), (10, 2, 0.8), (20, 1, 0.9375), (20, 3, 0.5), (30, 3, 0.875),
                 (40, 1, 0.875), (40, 2, 1.0), (50, 1, 0.875), (50, 3, 0.75)]
MOVIE_LINKS = [(10, 111, 1), (20, None, 2), (30, None, None)]
USER_TAGS = [(1, 10, "classic", 100)]
RATINGS = [(1, 10, 5.0, 100), (1, 20, 3.0, 200), (1, 30, 4.0, 300),
           (2, 20, 4.0, 100), (2, 10, 3.5, 100), (2, 40, 2.0, 200),
           (3, 10, 4.5, 100), (3, 30, 1.0, 200), (3, 50, 3.0, 300),
           (4, 20, 4.0, 100), (4, 10, 2.0, 200),
           (1001, 10, 5.0, 100)]

ROWS = {"users": USERS, "movies": MOVIES, "genres": GENRES, "movie_genres": MOVIE_GENRES,
        "genome_tags": GENOME_TAGS, "genome_scores": GENOME_SCORES, "movie_links": MOVIE_LINKS,
        "user_tags": USER_TAGS, "ratings": RATINGS}


def tables(spark, **changes):
    """The hand tables as DataFrames; keyword arguments replace a table's rows."""
    rows = dict(ROWS)
    rows.update(changes)
    return {name: spark.createDataFrame(r, RAW_SCHEMAS[name]) for name, r in rows.items()}


def _key(v):
    return (v is None, v if v is not None else 0)


def histories(ratings):
    """Brute-force histories: user -> rows ordered by time, movie, rating (nulls last)."""
    by_user = defaultdict(list)
    for u, m, r, t in ratings:
        by_user[u].append((u, m, r, t))
    return {u: sorted(rows, key=lambda x: (x[3], _key(x[1]), _key(x[2]))) for u, rows in by_user.items()}


def transition_counts(ratings):
    counts = defaultdict(int)
    for u, rows in histories(ratings).items():
        if u is None:
            continue
        for a, b in zip(rows, rows[1:]):
            counts[(a[1], b[1])] += 1
    return dict(counts)


def probabilities(ratings):
    counts = transition_counts(ratings)
    out = defaultdict(int)
    for (i, _), c in counts.items():
        out[i] += c
    return {(i, j): c / out[i] for (i, j), c in counts.items() if i is not None}


def next_movie_lists(ratings, k=10, n_seeds=2):
    """Brute-force sequential lists before the catalog join: user -> [(movie, score, rank)]."""
    probs = probabilities(ratings)
    hist = histories(ratings)
    out = {}
    for u, rows in hist.items():
        seeds = [r[1] for r in rows[-n_seeds:]]
        seen = {r[1] for r in rows} if u is not None else set()
        scores = defaultdict(float)
        for s in seeds:
            for (i, j), p in probs.items():
                if i == s and s is not None:
                    scores[j] += p
        cands = [(j, sc) for j, sc in scores.items() if j not in seen or j is None]
        cands.sort(key=lambda x: (-x[1], _key(x[0])))
        out[u] = [(j, sc, n + 1) for n, (j, sc) in enumerate(cands[:k])]
    return out
