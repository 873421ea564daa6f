"""Property checks against plain-Python versions on random inputs."""

from __future__ import annotations

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.functions.accesslog import query_params
from tessera.operators.joins import balanced_left_join

keys = st.one_of(st.none(), st.sampled_from(["a", "b", "c", "hot"]))


@settings(max_examples=15, deadline=None)
@given(
    left=st.lists(st.tuples(keys, st.integers(0, 5)), min_size=0, max_size=40),
    right=st.lists(st.tuples(keys, st.integers(0, 3)), min_size=0, max_size=8),
    limit=st.integers(1, 50),
)
def test_balanced_join_equals_a_nested_loop(spark, left, right, limit):
    ldf = spark.createDataFrame(left, "k string, n long")
    rdf = spark.createDataFrame(right, "k string, v long")
    got = Counter(tuple(r) for r in balanced_left_join(ldf, rdf, ["k"], max_hot_keys=limit).collect())
    want = Counter()
    for k, n in left:
        matches = [v for rk, v in right if k is not None and rk == k]
        for v in matches or [None]:
            want[(k, n, v)] += 1
    assert got == want


@settings(max_examples=10, deadline=None)
@given(urls=st.lists(st.text(alphabet="/ab?=#&%", min_size=0, max_size=12), min_size=1, max_size=20))
def test_query_params_equals_python(spark, urls):
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    got = [r[0] for r in df.select(query_params("url")).collect()]
    want = [u.split("?")[1] if "?" in u else None for u in urls]
    assert got == want
