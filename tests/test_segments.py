"""Frozen segments, migration, naming and summaries of segments, against NumPy."""

import numpy as np
import pytest

from marketlens.operators import migration
from marketlens.plans import jobs

SCHEMA = "customer_unique_id string, recency long, frequency long, monetary double"


def _rfm(spark, rows):
    return spark.createDataFrame([(p, int(a), int(b), float(c)) for p, (a, b, c) in rows.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def figures():
    r = np.random.default_rng(4)
    centres = np.array([[20, 5, 900], [40, 1, 60], [300, 1, 80], [260, 3, 700]])
    return {f"p{i}": np.maximum(1, np.round(centres[i % 4] * r.lognormal(0, 0.15, 3))) for i in range(400)}


def test_only_persons_whose_figures_change_move(spark, figures):
    later = dict(figures) | {f"new{i}": (5, 1, 50) for i in range(7)}
    later |= {"p0": figures["p2"], "p4": figures["p6"]}
    frozen = migration.freeze_segments(_rfm(spark, figures))
    persons = migration.persons_segments(_rfm(spark, figures), _rfm(spark, later), frozen)
    moves = {r.customer_unique_id: (r.from_segment, r.to_segment) for r in persons.collect()}
    home = {r.customer_unique_id: r.segment for r in frozen.segments(_rfm(spark, figures)).collect()}
    assert {p for p, (a, b) in moves.items() if a != b} == {"p0", "p4", *[f"new{i}" for i in range(7)]}
    assert moves["p0"] == (home["p0"], home["p2"]) and moves["new3"] == ("None", home["p1"])
    table = {(r.from_segment, r.to_segment): (r.persons, r.share) for r in migration.segment_migration(persons).collect()}
    assert sum(n for n, _ in table.values()) == len(later)
    assert table["None", home["p1"]] == (7, 1.0)
    assert table[home["p0"], home["p2"]] == (2, 2 / sum(s == home["p0"] for s in home.values()))


def test_no_earlier_persons(spark, figures):
    with pytest.raises(ValueError, match="no persons"):
        migration.freeze_segments(_rfm(spark, figures).limit(0))


def test_migration_job_keeps_every_person(spark, sf0001):
    moves = jobs.segment_migration(spark, sf0001).collect()
    assert sum(r.persons for r in moves) == jobs.rfm_features(spark, sf0001).count()
    assert all(sum(r.share for r in moves if r.from_segment == s) == pytest.approx(1) for s in {r.from_segment for r in moves})
