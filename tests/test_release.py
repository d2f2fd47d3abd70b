import random
from collections import Counter, defaultdict

from lakeforge.plans.release import coarsen_places


def released(rows, least):
    """Level by level, row by row."""
    out, waiting = [], list(rows)
    for shorten in (lambda p: p, lambda p: p[:2], lambda p: p[:1], None):
        groups, later = defaultdict(list), []
        for place, kind, n in waiting:
            if shorten and place is None:
                later.append((place, kind, n))
            else:
                groups[shorten(place) if shorten else None, kind].append((place, kind, n))
        for (place, kind), some in groups.items():
            if len(some) >= least:
                out += [(place, kind, n) for _, _, n in some]
            else:
                later += some
        waiting = later
    return out


def test_places_match_a_walk_through_the_levels(spark):
    rng = random.Random(6)
    places = ["1100001", "1100002", "1200001", "2100001", "2200001", "2200001", "2200001", "-000012", None]
    rows = [(rng.choice(places), rng.choice(["a", "a", "a", "b", None]), rng.randrange(3)) for _ in range(150)]
    rows += [("3100001", "alone", 1)] * 4 + [("1100001", "alone", 1)] * 2
    df = spark.createDataFrame(rows, "place string, kind string, n int")
    for least in (1, 5, 10, 40):
        found = [tuple(r) for r in coarsen_places(df, "place", ["kind"], least=least).collect()]
        assert Counter(found) == Counter(released(rows, least))
        assert all(n >= least for n in Counter((p, k) for p, k, _ in found).values())
    assert coarsen_places(df.limit(0), "place", ["kind"]).count() == 0
