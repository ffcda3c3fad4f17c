"""Tests for staging and loading, including files that fail validation. The corrupted values are synthetic."""

import json
import random

import pytest

from lapledger.operators import uniqueness
from lapledger.operators.integrity import (
    find_key_violations,
    find_foreign_key_violations,
)
from lapledger.plans.registration import REGISTER, register_sign_ups
from lapledger.runtime import JOB_ERRORS, Scratch
from tests.support import make_dataframe, sorted_tuples


def reference_sign_up_outcomes(sign_ups):
    refs, urls = set(), set()
    for driverid, ref, url in sign_ups:
        if ref is None or url is None:
            yield driverid, "incomplete", None
        elif (ref := ref.rstrip(" ").lower()) in refs:
            yield driverid, "ref_taken", None
        elif (url := url.rstrip(" ").lower()) in urls:
            yield driverid, "url_taken", None
        else:
            refs.add(ref)
            urls.add(url)
            yield driverid, "accepted", True


@pytest.mark.parametrize("batch_size", [200, 45])
def test_batched_sign_ups_match_sequential_processing(spark, store, batch_size):
    rng = random.Random(6)
    values = [None, "", r"\N", "é", "É ", "e", " e", *map(str, range(25))]
    chain = [(f"ref{(i + 1) // 2}", f"url{i // 2}") for i in range(12)]
    ref_url_pairs = chain + [
        (rng.choice(values), rng.choice(values)) for _ in range(100)
    ]
    sign_ups = [
        (driverid, *pair) for driverid, pair in enumerate(ref_url_pairs, start=-5)
    ]

    def register_batch(rows):
        batch_df = make_dataframe(
            spark, "driverid bigint, driverref string, url string", rows[::-1]
        )
        return sorted_tuples(register_sign_ups(store, batch_df))

    outcomes = [
        row
        for i in range(0, len(sign_ups), batch_size)
        for row in register_batch(sign_ups[i : i + batch_size])
    ]
    assert outcomes == list(reference_sign_up_outcomes(sign_ups))
    assert all(outcome != "accepted" for _, outcome, _ in register_batch(sign_ups))
    registered = sorted_tuples(
        store.read(REGISTER.name).select("driverid", "is_active")
    )
    assert registered == [
        (driverid, True) for driverid, _, is_active in outcomes if is_active
    ]


def test_long_conflict_chain_resolves_in_few_passes(spark, monkeypatch):
    calls = []
    original = uniqueness._first_in_all_lines
    monkeypatch.setattr(
        uniqueness,
        "_first_in_all_lines",
        lambda *args: calls.append(1) or original(*args),
    )
    chain_df = spark.range(5000).selectExpr(
        "id", "string((id + 1) div 2) AS ref", "string(id div 2) AS url"
    )
    with Scratch(spark) as scratch:
        accepted_df = uniqueness.resolve_unique_conflicts(
            chain_df, "id", ["ref", "url"], scratch
        )
        assert sorted_tuples(accepted_df.select("id")) == [
            (i,) for i in range(0, 5000, 2)
        ]
    assert len(calls) < 10
