"""The snapshot rule against a plain Python model applied one commit at a time."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stowline.operators import keyed
from stowline.operators.keyed import KeySpec

SPEC = KeySpec("id", "date", ("v",))
BATCH = "id bigint, date string, v string"
LOG = "_commit_time string, _op string, id bigint, date string, v string"

rows_ = st.lists(st.tuples(st.integers(1, 4), st.sampled_from(["d1", "d2", None]), st.sampled_from(["a", "b", "c"])),
                 min_size=0, max_size=5)
ops = st.lists(st.tuples(st.sampled_from(["upsert", "insert", "delete", "overwrite"]), rows_), min_size=1, max_size=5)


def model(history):
    """Apply each commit to a list of (commit, id, date, v) rows."""
    state: list[tuple] = []
    states = []
    for n, (op, batch) in enumerate(history):
        c = f"{n:03d}"
        if op == "upsert":
            best = {}
            for r in batch:
                best[(r[0], r[1])] = max(best.get((r[0], r[1]), r), r, key=lambda x: (x[2],))
            state = [s for s in state if (s[1], s[2]) not in best] + [(c, *r) for r in best.values()]
        elif op == "insert":
            state = state + [(c, *r) for r in batch]
        elif op == "delete":
            gone = {(r[0], r[1]) for r in batch}
            state = [s for s in state if (s[1], s[2]) not in gone]
        else:
            touched = {r[1] for r in batch}
            state = [s for s in state if s[2] not in touched] + [(c, *r) for r in batch]
        states.append((c, Counter(state)))
    return states


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(history=ops)
def test_snapshot_equals_sequential_model(spark, history):
    log = spark.createDataFrame([], LOG)
    for n, (op, batch) in enumerate(history):
        c = f"{n:03d}"
        b = spark.createDataFrame(batch, BATCH)
        if op == "upsert":
            new = keyed.upsert_rows(b, SPEC, c)
        elif op == "insert":
            new = keyed.bulk_insert_rows(b, c)
        elif op == "delete":
            new = keyed.delete_rows(b, SPEC, c)
        else:
            new = keyed.overwrite_rows(b, b, SPEC, c)
        log = spark.createDataFrame(keyed.append_log(log, new).collect(), LOG)
    for c, want in model(history):
        got = Counter(tuple(r) for r in keyed.as_of(log, SPEC, c, cleared=True).collect())
        assert got == want, c
