"""Property tests: the merge and key operators against plain-Python models."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starforge.operators import scd
from starforge.operators.keys import assign_surrogate_keys

names = st.sampled_from([None, "", "a", "A", "a ", "b"])
rows = st.dictionaries(st.integers(0, 12), st.tuples(names, names), max_size=8)
SCHEMA = "key int, name string, code string"
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _norm(v):
    return "" if v is None else v


def expected_type1(target, source, delete_missing):
    out = {}
    for k, (sk, n, c) in target.items():
        if k in source:
            sn, sc = source[k]
            changed = (_norm(n), _norm(c)) != (_norm(sn), _norm(sc))
            out[k] = (sk, sn, sc) if changed else (sk, n, c)
        elif not delete_missing:
            out[k] = (sk, n, c)
    mark = max([sk for sk, _, _ in target.values()], default=0)
    for i, k in enumerate(sorted(k for k in source if k not in target), start=1):
        out[k] = (mark + i, *source[k])
    return out


@SETTINGS
@given(target=rows, source=rows, delete_missing=st.booleans())
def test_type1_merge_matches_model(spark, target, source, delete_missing):
    tgt = {k: (i + 1, n, c) for i, (k, (n, c)) in enumerate(sorted(target.items()))}
    t_df = spark.createDataFrame([(sk, k, n, c) for k, (sk, n, c) in tgt.items()], "sk long, " + SCHEMA)
    s_df = spark.createDataFrame([(k, n, c) for k, (n, c) in source.items()], SCHEMA)
    result = scd.scd1_merge(t_df, s_df, "key", ["name", "code"], "sk", len(tgt), delete_missing)
    got = {r.key: (r.sk, r.name, r.code) for r in result.table.collect()}
    assert got == expected_type1(tgt, source, delete_missing)


@SETTINGS
@given(keys=st.sets(st.text(min_size=1, max_size=4), max_size=40), parts=st.integers(1, 7),
       start=st.integers(0, 1000))
def test_surrogate_keys_are_consecutive_in_key_order(spark, keys, parts, start):
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(parts)
    got = {r.k: r.sk for r in assign_surrogate_keys(df, "sk", "k", start, parts).collect()}
    ordered = sorted(keys, key=lambda s: s.encode("utf-8"))
    assert got == {k: start + i + 1 for i, k in enumerate(ordered)}


DAYS = [__import__("datetime").date(2024, m, 1) for m in (1, 3, 6)]


def _key(day):
    return day.year * 10000 + day.month * 100 + day.day


def expected_type2(extracts):
    """Plain-Python type 2 history: (sk, key, name, valid_from, valid_to, is_current)."""
    import datetime as dt

    versions, open_by_key, mark = [], {}, 0
    for day, image in zip(DAYS, extracts):
        changed_or_new = []
        for k in sorted(image):
            cur = open_by_key.get(k)
            if cur is None or _norm(versions[cur][2]) != _norm(image[k]):
                changed_or_new.append(k)
        for k in changed_or_new:
            cur = open_by_key.get(k)
            if cur is not None:
                sk, key, name, vf, _, _ = versions[cur]
                versions[cur] = (sk, key, name, vf, _key(day - dt.timedelta(days=1)), False)
            mark += 1
            versions.append((mark, k, image[k], _key(day), None, True))
            open_by_key[k] = len(versions) - 1
    return sorted(versions)


@SETTINGS
@given(extracts=st.lists(st.dictionaries(st.integers(0, 6), names, max_size=5), min_size=1, max_size=3))
def test_type2_history_matches_model(spark, extracts):
    hist = spark.createDataFrame([], "sk long, key int, name string, valid_from int, valid_to int, "
                                     "is_current boolean")
    mark = 0
    for day, image in zip(DAYS, extracts):
        src = spark.createDataFrame(list(image.items()), "key int, name string")
        result = scd.scd2_version(hist, src, "key", ["name"], "sk", day, mark)
        hist, mark = result.table, result.high_water_mark
    got = sorted(tuple(r) for r in hist.select("sk", "key", "name", "valid_from", "valid_to", "is_current")
                 .collect())
    assert got == expected_type2(extracts)


@SETTINGS
@given(pairs=st.lists(st.tuples(names, names, names, names), min_size=1, max_size=20))
def test_change_modes_obey_their_laws(spark, pairs):
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    from starforge.functions.expressions import change_detect

    df = spark.createDataFrame(pairs, "a1 string, b1 string, a2 string, b2 string")
    old, new = [F.col("a1"), F.col("b1")], [F.col("a2"), F.col("b2")]
    types = [T.StringType(), T.StringType()]
    flags = df.select(*[change_detect(old, new, types, m).alias(m) for m in ("default", "ignore_case", "strict")])
    for r in flags.collect():
        assert not r.default or r.strict
        assert not r.ignore_case or r.default
