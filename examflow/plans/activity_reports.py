"""Lateness, scoring, activity and store-failure reports over the warehouse events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from examflow.operators import activity, grading, integrity, lateness
from examflow.plans import active_students
from examflow.plans.session_reports import events_fact, landed, session_summary_view
from examflow.session import run_folder
from examflow.sources.tables import QUESTION_BANK, TEST_CATALOG, read_table


def late_submission_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return lateness.late_submission_audit(events_fact(spark, data_dir))


def late_flag_inline(spark: SparkSession, data_dir: str) -> DataFrame:
    return lateness.late_flag_inline(events_fact(spark, data_dir))


def late_submissions_by_test_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return lateness.late_submissions_by_test_day(late_submission_audit(spark, data_dir))


def store_error_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the failure feed to its own output and return it as read back."""
    path = f"{run_folder(spark, 'store-error-feed')}/store_errors"
    activity.store_error_feed(events_fact(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def store_error_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.store_error_rate_by_hour(events_fact(spark, data_dir))


def event_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.event_arrival_lag(landed(spark, data_dir))


def student_test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.student_test_scores(events_fact(spark, data_dir),
                                        read_table(spark, data_dir, TEST_CATALOG))


def test_leaderboard_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.test_leaderboard(student_test_scores(spark, data_dir), top=10)


def question_answer_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.question_answer_distribution(events_fact(spark, data_dir),
                                                 read_table(spark, data_dir, QUESTION_BANK))


def resubmit_improvement(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.resubmit_improvement(events_fact(spark, data_dir))


def session_funnel_by_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.session_funnel_by_test(session_summary_view(spark, data_dir))


def daily_active_students(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.daily_active_students(events_fact(spark, data_dir))


def student_activity_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.student_activity_streaks(events_fact(spark, data_dir))


def time_to_answer_by_question(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.time_to_answer_by_question(events_fact(spark, data_dir))


def lost_answers_after_store_error(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.lost_answers_after_store_error(events_fact(spark, data_dir))


def student_answer_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.student_answer_timeline(events_fact(spark, data_dir))


def deadline_overrun_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.deadline_overrun_submissions(events_fact(spark, data_dir),
                                                 read_table(spark, data_dir, TEST_CATALOG))


def question_discrimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point-biserial discrimination of each question from first answers."""
    return activity.question_discrimination(events_fact(spark, data_dir))


def copied_answer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students who gave the same three or more wrong answers to a test within two minutes."""
    return integrity.copied_answer_pairs(events_fact(spark, data_dir))


def test_regrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final results by the answer key, without late submissions."""
    return grading.test_regrade(events_fact(spark, data_dir), read_table(spark, data_dir, QUESTION_BANK))


def rolling_active_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the active days of all students, then count them over 1, 7 and 28 days."""
    path = f"{run_folder(spark, 'active-students')}/active_days"
    active_students.add_active_days(spark, path, events_fact(spark, data_dir), read_table(spark, data_dir, TEST_CATALOG))
    return active_students.rolling_active_students(active_students.read_active_days(spark, path))
