"""The copied-answer screen, the activity cube and the regrading against plain restatements.
All students, answers and times are made up for the test."""

from __future__ import annotations

import datetime as dt
import itertools
import random

from examflow.operators.cube import activity_cube
from examflow.operators.grading import test_regrade as regrade
from examflow.operators.integrity import copied_answer_pairs
from examflow.plans import active_students
from examflow.schemas import LANDED_EVENT, STUDENT_DIM

START = dt.datetime(2026, 3, 2, 9)


def event(i, kind, student, session="s", test="T1", question=None, answer=None, right=None, at=START):
    return (f"e{i}", kind, test, student, question, session, answer, right, None, at, START, None, None, None, None)


def events_df(spark, rows):
    return spark.createDataFrame(rows, LANDED_EVENT)


def test_copied_answers_match_brute_force(spark):
    rng = random.Random(4)
    firsts, rows = {}, []
    for s, t, q in itertools.product(range(40), ("T1", "T2"), range(8)):
        answer = rng.choices(["A", " a\t", "B", "C", "", None], [8, 2, 3, 2, 1, 1])[0]
        at = rng.choice([None] + [START + dt.timedelta(seconds=60 * q + rng.choice([0, 30, 90, 120, 121, 200]))] * 15)
        right = rng.choice([False, False, False, True, None])
        rows.append(event(len(rows), "answer_submit", f"S{s}", test=t, question=f"Q{q}", answer=answer, right=right, at=at))
        if right is False and at and (answer or "").strip():
            firsts[t, f"S{s}", f"Q{q}"] = (answer.strip().upper(), at)
    want = set()
    for t in ("T1", "T2"):
        for a, b in itertools.combinations(sorted({s for u, s, _ in firsts if u == t}), 2):
            both = [(firsts[t, a, f"Q{q}"], firsts[t, b, f"Q{q}"]) for q in range(8)
                    if (t, a, f"Q{q}") in firsts and (t, b, f"Q{q}") in firsts]
            shared = [(x[1], y[1]) for x, y in both if x[0] == y[0] and abs((x[1] - y[1]).total_seconds()) <= 120]
            if len(shared) >= 3:
                times = [time for pair in shared for time in pair]
                want.add((t, a, b, len(shared), len(both), min(times), max(times)))
    got = [tuple(r) for r in copied_answer_pairs(events_df(spark, rows)).collect()]
    assert len(want) > 50 and len(got) == len(set(got)) and set(got) == want
    assert copied_answer_pairs(events_df(spark, [])).count() == 0


def test_cube_counts_everyone_once_at_every_level(spark):
    rng = random.Random(6)
    tests = {"T1": "maths", "T2": None, "T3": "art"}
    classes = {"S1": "9-A", "S2": "9-A", "S3": None, "S4": "9-B"}
    rows = [event(i, rng.choice(["answer_submit", "page_view", None]), rng.choice([*classes, "S5", None]),
                  rng.choice(["a", "b", "", None]), rng.choice([*tests, "T4", None]), right=rng.choice([True, False, None]),
                  at=rng.choice([None] + [START + dt.timedelta(days=rng.randint(0, 15))] * 9)) for i in range(400)]
    dimension = spark.createDataFrame([(s, "n", c, "e", dt.date(2026, 1, 1), None, True) for s, c in classes.items()], STUDENT_DIM)
    catalog = spark.createDataFrame([(t, "n", "TC1", s, 5, None) for t, s in tests.items()],
                                    "test_id string, test_name string, teacher_id string, subject string, total_questions int, deadline_date date")
    cells = {}
    for r in rows:
        if r[9]:
            day = r[9].date()
            place = (tests.get(r[2]), classes.get(r[3]), day - dt.timedelta(days=day.weekday()))
            for keep in itertools.product([True, False], repeat=3):
                cells.setdefault((keep, *(p if k else None for p, k in zip(place, keep))), []).append(r)
    want = set()
    for (keep, *place), held in cells.items():
        answers = [r[7] for r in held if r[1] == "answer_submit"]
        right, wrong = answers.count(True), answers.count(False)
        want.add((*keep, *place, len({r[3] for r in held if r[3]}), len({r[5] for r in held if r[5]}), len(held), right, wrong,
                  right / (right + wrong) if right + wrong else None))
    got = [tuple(r) for r in activity_cube(events_df(spark, rows), dimension, catalog).collect()]
    assert len(got) == len(want) and set(got) == want


def test_regrade_takes_the_last_answer_in_time(spark):
    def at(minutes):
        return START + dt.timedelta(minutes=minutes)
    rows = [event(0, "session_start", "S1"),
            event(1, "answer_submit", "S1", question="Q1", answer="B", right=True, at=at(1)),      # the flag is wrong
            event(2, "answer_resubmit", "S1", question="Q1", answer=" a", right=False, at=at(30)),  # just in time
            event(3, "answer_submit", "S1", question="Q2", answer="A", at=at(5)),
            event(4, "answer_resubmit", "S1", question="Q2", answer="C", at=at(31)),               # late, and worse
            event(5, "answer_submit", "S2", session=None, question="Q2", answer="A", at=None),
            event(6, "answer_submit", "S2", session=None, question="Q9", answer="A", at=at(1)),    # not in the bank
            event(7, "answer_submit", "S3", session="s", question="Q1", answer="A", at=at(40))]    # late only
    bank = spark.createDataFrame([("T1", "Q1", "A"), ("T1", "Q2", "A"), ("T1", "Q3", "B")],
                                 "test_id string, question_id string, correct_answer string")
    got = {(r.student_id, r.questions, r.answered, r.correct, r.correct_with_late, round(r.score, 3))
           for r in regrade(events_df(spark, rows), bank).collect()}
    assert got == {("S1", 3, 2, 2, 1, 0.667), ("S2", 3, 1, 1, 1, 0.333), ("S3", 3, 0, 0, 1, 0.0)}


def test_active_days_added_load_by_load(spark, scratch_dir):
    rng = random.Random(8)
    rows = [event(i, "page_view", rng.choice(["S1", "S2", "S3", None]), test=rng.choice(["T1", "T2", None]),
                  at=START + dt.timedelta(days=rng.choice([0, 1, 3, 9, 40, 41]))) for i in range(60)]
    catalog = spark.createDataFrame([("T1", "n", "TC1", "maths", 5, None), ("T2", "n", "TC1", None, 5, None)],
                                    "test_id string, test_name string, teacher_id string, subject string, total_questions int, deadline_date date")
    for load in (rows[:20], rows[40:], rows[20:40], rows[40:], []):
        active_students.add_active_days(spark, f"{scratch_dir}/days", events_df(spark, load), catalog)
    stored = active_students.read_active_days(spark, f"{scratch_dir}/days")
    subject = {"T1": "maths"}
    active = {(subject.get(r[2]), r[3], r[9].date()) for r in rows if r[3]}
    assert {tuple(r) for r in stored.collect()} == active and stored.count() == len(active)
    want = set()
    for day in (START.date() + dt.timedelta(days=d) for d in range(42)):
        for group in [(True, "maths"), (True, None), (False, None)]:
            counts = [len({s for sub, s, d in active if (not group[0] or sub == group[1]) and 0 <= (day - d).days < n})
                      for n in (1, 7, 28)]
            if counts[2]:
                want.add((*group, day, *counts))
    assert {tuple(r) for r in active_students.rolling_active_students(stored).collect()} == want
