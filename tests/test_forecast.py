"""Forecasts, releases and speed: hand-worked rows, and resampling against numpy."""

from __future__ import annotations

from datetime import date, datetime

import numpy as np
import pytest

from roadstats.operators import aggregate
from roadstats.plans import analyses, forecast, risk
from roadstats.sources.tables import UNLINKED_CRASH_ID
from tests.rows import charges, persons, units


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_young_months_grow_as_older_ones_did(spark):
    def hurt(crash, month, count, first=1):
        return [{"CRASH_ID": crash, "PRSN_NBR": n, "TOT_INJRY_CNT": 1, "RPT_TS": datetime(2021, month, 15)}
                for n in range(first, first + count)]

    p = persons(spark, [
        *hurt(1, 1, 2), *hurt(1, 2, 2, first=3),    # January: 2 hurt, 4 a month later, then unchanged
        *hurt(2, 2, 3), *hurt(2, 4, 1, first=4),    # February: 3 hurt, one more only after the cutoff
        *hurt(3, 3, 5),                             # March
        *hurt(4, 4, 9),                             # first reported after the cutoff
        *hurt(UNLINKED_CRASH_ID, 1, 50),
    ])
    # From age 0 to 1 tolls grew by (4 + 3) / (2 + 3), from 1 to 2 not at all.
    assert rows(forecast.toll_forecast(p.union(p), date(2021, 4, 1))) == [
        (date(2021, 1, 1), 4, 4.0, 4, 0, 0.0, 0),
        (date(2021, 2, 1), 3, 3.0, 4, 0, 0.0, 0),
        (date(2021, 3, 1), 5, 7.0, 5, 0, 0.0, 0),
    ]
    with pytest.raises(ValueError):
        forecast.toll_forecast(p, date(2021, 4, 2))
    assert rows(forecast.toll_forecast(persons(spark, []), date(2021, 4, 1))) == []


def test_forecast_follows_changes_in_more_tasks_when_there_are_more_reports(spark, monkeypatch):
    monkeypatch.setattr(aggregate, "ROWS_PER_TASK", 50)
    p = persons(spark, [{"CRASH_ID": n, "TOT_INJRY_CNT": 1, "RPT_TS": datetime(2021, 1, 15)} for n in range(1000)])
    assert analyses.toll_changes(p).rdd.getNumPartitions() == 20
    assert rows(forecast.toll_forecast(p, date(2021, 2, 1))) == [(date(2021, 1, 1), 1000, 1000.0, 1000, 0, 0.0, 0)]


def test_small_groups_are_widened_or_withheld(spark):
    zips = ["75001"] * 3 + ["75002-1234", "75003"] + ["80001"] + [None, "7500", "75001\n"]
    p = persons(spark, [{"CRASH_ID": n, "DRVR_ZIP": z, "DEATH_CNT": n % 2} for n, z in enumerate(zips)])
    assert rows(risk.public_casualty_release(p.union(p), least=3)) == [
        (None, None, None, "75001", 3, 1, 1),
        (None, None, None, None, 6, 3, 3),
    ]
    assert rows(risk.public_casualty_release(p, least=2)) == [
        (None, None, None, "750", 2, 1, 1),
        (None, None, None, "75001", 3, 1, 1),
        (None, None, None, None, 4, 2, 2),
    ]
    assert rows(risk.public_casualty_release(p, least=10)) == []


@pytest.mark.parametrize("text, excess", [
    ("SPEEDING - 12 MPH OVER IN A 55 ZONE", 12),
    ("speeding 7  mph   over", 7),
    ("5 MPH OVER/15 MPH OVER, 9 MPH OVER", 15),
    ("12MPH OVER", None), ("1234 MPH OVER", None), ("A12 MPH OVER", None), ("12 MPH OVERTAKING", None),
    ("12 MPH\tOVER", None), ("12 MPH OVERÉ", None), ("", None), (None, None),
])
def test_excess_is_read_from_the_charge(spark, text, excess):
    found = risk.speed_excess_casualties(charges(spark, [{"CRASH_ID": 1, "CHARGE": text}]), persons(spark, []))
    assert rows(found) == ([(excess, 1, 0, 0, 0, None)] if excess else [])


def test_a_crash_has_its_greatest_excess(spark):
    c = charges(spark, [{"CRASH_ID": n, "CHARGE": f"{mph} MPH OVER"}
                        for n, mph in ((1, 5), (1, 20), (2, 20), (UNLINKED_CRASH_ID, 20))])
    p = persons(spark, [
        {"CRASH_ID": 1, "TOT_INJRY_CNT": 1}, {"CRASH_ID": 1, "TOT_INJRY_CNT": 0, "RPT_TS": datetime(2022, 1, 1)},
        {"CRASH_ID": 1, "PRSN_NBR": 2, "DEATH_CNT": 1}, {"CRASH_ID": 3, "DEATH_CNT": 1},
        {"CRASH_ID": UNLINKED_CRASH_ID, "DEATH_CNT": 1}])
    assert rows(risk.speed_excess_casualties(c.union(c), p.union(p))) == [(20, 2, 2, 1, 1, 0.5)]


def test_listed_makes_stay_as_often_as_in_drawn_samples(spark):
    """Makes of close counts; the shares are compared with those that drawing crash by crash gives."""
    rng = np.random.default_rng(5)
    makes = rng.choice(8, size=150, p=np.arange(8, 0, -1) / 36)
    p = [{"CRASH_ID": n, "PRSN_TYPE_ID": "DRIVER", "DEATH_CNT": 1, "PRSN_AIRBAG_ID": "NOT DEPLOYED"} for n in range(150)]
    u = [{"CRASH_ID": n, "VEH_MAKE_ID": f"M{m}"} for n, m in enumerate(makes)]
    # Only unlinked rows carry this make to the top.
    unlinked = {"CRASH_ID": UNLINKED_CRASH_ID}
    found = forecast.top_five_stability(
        persons(spark, [*p, {**p[0], **unlinked}]),
        units(spark, [*u, *[{**unlinked, "VEH_MAKE_ID": "STRAY"}] * 90]), charges(spark, [])).collect()

    kept = np.zeros(8)
    for _ in range(4000):
        counts = np.bincount(rng.choice(makes, size=150), minlength=8)
        kept[[m for m in np.argsort(-counts, kind="stable")[:5] if counts[m]]] += 1 / 4000
    shares = {r["label"]: r["kept_share"] for r in found if r["analysis"] == 3}
    assert len(shares) == 5 and shares.pop("STRAY") == 0
    for label, share in shares.items():
        assert share == pytest.approx(kept[int(label[1:])], abs=0.05)
    assert {r["analysis"] for r in found} == {3}
