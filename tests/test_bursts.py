"""Bursts of marks that arrive in several files, late and across midnight, with restarts between files."""

from __future__ import annotations

import datetime as dt
import os
import random

import pandas as pd

from coverlens.sources import schemas
from coverlens.streaming.bursts import ALERTS, entered_marks, watch_uploads
from coverlens.streaming.submissions import read_target
from tests.test_worked_answers import mark

MIDNIGHT = dt.datetime(2024, 9, 3)


def plain(rows: list[tuple], gap: int, least: int) -> list[tuple]:
    first, times = {}, {}
    for r in rows:
        key = (r[-3], r[-1])
        if r[0] not in first or key < first[r[0]][0]:
            first[r[0]] = (key, r[9], r[10])
    for _, operator, at in first.values():
        if operator is not None:
            times.setdefault(operator, []).append(at)
    found = []
    for operator, own in times.items():
        run: list = []
        for at in [*sorted(own), dt.datetime.max]:
            if run and (at - run[-1]).total_seconds() > gap:
                if len(run) >= least:
                    found.append((operator, run[0], run[least - 1], len(run)))
                run = []
            run.append(at)
    return sorted(found)


def test_alerts_after_each_file_equal_those_of_all_marks_so_far(spark, scratch):
    """Marks made up for the test: an operator who works through midnight, pauses of exactly the gap, versions out of order."""
    rng = random.Random(2)
    rows = []
    for i in range(160):
        operator = rng.choice([1, 1, 2, None])
        at = MIDNIGHT + dt.timedelta(seconds=rng.choice([-60, 0, 60, 120, 5000, 90000]) + 10 * rng.randint(-9, 9))
        for delivery in rng.sample([1, 2, 3], rng.randint(1, 2)):
            moved = at if rng.random() < 0.9 else at + dt.timedelta(days=2)
            rows.append((*mark(i, 1, operator=operator, created=moved), MIDNIGHT + dt.timedelta(minutes=rng.randint(0, 50)), False, delivery))
    table, arrived, sizes = os.path.join(scratch, "mark_changes.parquet"), [], []
    for delivery in (2, 1, 3):
        part = [r for r in rows if r[-1] == delivery]
        arrived += part
        spark.createDataFrame(part, schemas.MARK_CHANGES).coalesce(1).write.mode("append").parquet(table)
        watch_uploads(spark, scratch, os.path.join(scratch, "home"), 20, 5)
        got = sorted(tuple(r) for r in read_target(spark, os.path.join(scratch, "home", "alerts"), ALERTS).collect())
        assert got == plain(arrived, 20, 5)
        sizes.append(len(got))
    assert min(sizes) >= 2


class Held:
    """Stands in for the streaming state of one block of marks."""

    exists = False

    def update(self, value: tuple) -> None:
        self.exists, self.get = True, value


def test_one_call_takes_in_a_whole_block_of_marks():
    """Versions made up for the test: 5,000 marks, then an earlier version of every tenth by another operator, later ones of the rest."""
    state, names = Held(), ["id", "updated_at", "delivery", "operator", "at"]
    first = pd.DataFrame([(i, 100, 1, i % 7 - 1, i) for i in range(5000)], columns=names)
    second = pd.DataFrame([(i, 50 if i % 10 == 0 else 200, 2, 9, i) for i in range(5000)], columns=names)
    entered, moved = (pd.concat(entered_marks((0,), iter([part]), state)) for part in (first, second))
    assert sorted(entered.itertuples(index=False, name=None)) == sorted((i % 7 - 1, i, 1) for i in range(5000) if i % 7)
    gone = [(i % 7 - 1, i, -1) for i in range(0, 5000, 10) if i % 7]
    assert sorted(moved.itertuples(index=False, name=None)) == sorted(gone + [(9, i, 1) for i in range(0, 5000, 10)])
