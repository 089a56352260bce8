"""Approximate aggregations stay within their error bounds, and models generalize to unseen data."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from tests.support import (
    DAY,
    HOUR,
    MINUTE,
    NOW,
    SqlResults,
    add_rows,
    create_df,
    make_dead_letter,
    make_message,
    make_payload,
    read_snapshot_table,
    make_stored_event,
    create_topic_df,
    write_tables,
)
from tidegate.operators.letters import read_dead_letters
from tidegate.plans.audience import automation, rollups
from tidegate.plans.dead_letters import clusters
from tidegate.plans.models import durations, reject_risk, volume
from tidegate.plans.windowing import watermarks
from tidegate.schemas import EVENT_TYPES, MAIN_TOPIC, RAW_TABLE
from tidegate.session import forced_settings
from tidegate.streaming import running_counts


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = """CASE WHEN id % 3 = 0 THEN 'flood' WHEN id % 7 = 0 THEN NULL
        WHEN id % 301 = 1 THEN '' WHEN id % 1201 = 2 THEN 'modest' ELSE string(id) END AS msg_key"""
    messages_df = spark.range(300_000, numPartitions=5).selectExpr(key_expr)
    exact_counts = Counter(
        key for key in messages_df.toArrow()["msg_key"].to_pylist() if key is not None
    )
    with forced_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        heavy_hitters = automation.find_heavy_hitters(messages_df).collect()
    assert {row.msg_key for row in heavy_hitters} == {"flood", ""}
    for row in heavy_hitters:
        assert row.keyed_messages == exact_counts.total()
        assert (
            abs(row.approx_messages - exact_counts[row.msg_key])
            <= 0.001 * exact_counts.total()
        )


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_lateness_quantiles_are_within_rank_error(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    valid_messages = SqlResults(input_dir)["valid_messages"]
    lags_by_device = defaultdict(list)
    for row in valid_messages.select(["device_type", "lag_ms"]).to_pylist():
        lags_by_device[row["device_type"]].append(int(row["lag_ms"]))
    estimates = watermarks.approx_lateness_quantiles(spark, input_dir).collect()
    assert len(estimates) == 5 * len(lags_by_device)
    for device, per_mille, message_count, lag in estimates:
        sorted_lags = sorted(lags_by_device[device])
        tolerance = 0.0005 * message_count + 1
        min_rank = bisect_left(sorted_lags, lag) + 1
        max_rank = bisect_right(sorted_lags, lag)
        assert message_count == len(sorted_lags)
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= message_count * per_mille / 1000
            <= max_rank + tolerance
        )


def test_lateness_quantiles_stay_accurate_beyond_sketch_capacity(spark):
    row_count = 2_000_000
    validated_df = spark.range(row_count, numPartitions=6).selectExpr(
        "true AS passed",
        "'tv' AS device_type",
        "0 AS timestamp_ms",
        f"id * 7 % {row_count} AS now_ms",
    )
    for row in watermarks.estimate_lateness(validated_df).collect():
        assert abs(row.lag_ms - row_count * row.per_mille / 1000) <= 0.0005 * row_count


def test_estimates_daily_and_weekly_users_from_stored_sketches(spark, tmp_path, output):
    rng = random.Random(4)
    events = [
        make_stored_event(
            NOW - days_ago * DAY,
            user_id=f"u{rng.randrange(20_000)}",
            country_code=country,
        )
        for days_ago in (0, 1, 6, 7, 20)
        for country in ("NZ", "NA", "")
        for _ in range(3000 if days_ago < 20 else 1)
    ]
    input_dir = write_tables(
        tmp_path / "input", page_events_raw=[*events, make_stored_event(user_id=None)]
    )
    sql_rows = SqlResults(input_dir)["daily_and_weekly_users"].to_pylist()
    exact_rows = sorted(tuple(row.values()) for row in sql_rows)
    approx_rows = sorted(
        rollups.approx_users_rollup(spark, input_dir, output).collect()
    )
    assert [row[:3] for row in approx_rows] == [row[:3] for row in exact_rows]
    for approx_row, exact_row in zip(approx_rows, exact_rows):
        for approx_count, exact_count in zip(
            approx_row[3:], exact_row[3:], strict=True
        ):
            assert abs(approx_count - exact_count) <= max(3, 0.05 * exact_count)
    assert read_snapshot_table(spark, f"{output}/user_sketches").count() == 15


def test_redelivery_increases_event_count_but_not_approx_users(spark, tmp_path, output):
    for first_offset in (0, 5000):
        messages = [
            make_message(first_offset + n, make_payload(user_id=f"u{n}"))
            for n in range(4000)
        ]
        array_user_message = make_message(
            first_offset + 4000, make_payload(user_id=[1], country_code="NA")
        )
        add_rows(tmp_path, MAIN_TOPIC, [*messages, array_user_message])
        counts_df = running_counts.approx_window_users(spark, str(tmp_path), output)
    no_users_row, many_users_row = counts_df.orderBy("country_code").collect()
    assert (
        no_users_row.event_count,
        no_users_row.approx_users,
        many_users_row.event_count,
    ) == (2, 0, 8000)
    assert abs(many_users_row.approx_users - 4000) <= 200


def test_forecast_error_is_comparable_to_hourly_mean_baseline(
    spark, sample_dir, output
):
    rows = volume.volume_forecast(spark, sample_dir, output).collect()
    forecast_error, baseline_error = (
        sum(abs(row.actual - row[name]) for row in rows)
        for name in ("forecast", "baseline")
    )
    assert all(0 <= row.forecast < math.inf for row in rows)
    assert forecast_error <= 1.15 * baseline_error + 10
    assert math.isclose(
        read_snapshot_table(spark, f"{output}/volume_evaluation")
        .first()
        .forecast_error,
        forecast_error,
    )


def test_forecast_ignores_past_outlier_and_holdout_day(spark, tmp_path):
    daily_volumes = [500, 10, 10, 300, 10, 10, 10, 10]
    events = [
        make_stored_event(NOW - days_ago * DAY)
        for days_ago, n in enumerate(daily_volumes)
        for _ in range(n)
    ]
    forecast_df = volume.volume_forecast(
        spark, write_tables(tmp_path, page_events_raw=events)
    )
    (noon_row,) = forecast_df.where("actual > 0").collect()
    assert noon_row.actual == 500
    assert 10 <= noon_row.forecast <= 13 < noon_row.baseline


def test_risk_model_learns_failure_rate_per_client(spark, tmp_path, output):
    rng = random.Random(5)
    failure_rates = {"Old/1": 0.4, "New/2": 0.02}
    events = [
        (
            NOW + rng.randrange(180) * MINUTE,
            client,
            None if rng.random() < rate else "ada",
        )
        for client, rate in list(failure_rates.items()) * 1500
    ]
    messages = [
        make_message(
            offset,
            make_payload(event_time, extra={"ua": client}, user_id=user),
            event_time,
        )
        for offset, (event_time, client, user) in enumerate(
            [*events, (NOW + 2 * HOUR, "Unseen/3", "bo")]
        )
    ]
    input_dir = write_tables(tmp_path / "input", page_events=messages)
    predictions = reject_risk.reject_risk_model(spark, input_dir, output).collect()
    risks = {row.client: row.risk for row in predictions}
    assert len(predictions) == sum(
        row["arrived_at"] >= NOW + 2 * HOUR for row in messages
    )
    assert 0 < risks["New/2"] < 0.05 < risks["Unseen/3"] < 0.35 < risks["Old/1"] < 0.45
    losses = read_snapshot_table(spark, f"{output}/risk_evaluation").first()
    assert (
        losses.model_loss
        < (losses.overall_baseline_loss + losses.client_baseline_loss) / 2
    )


def test_imputation_error_is_comparable_to_per_type_median_baseline(
    spark, sample_dir, output
):
    predictions = durations.duration_imputation(spark, sample_dir, output).collect()
    assert all(0 <= row.predicted_ms < math.inf for row in predictions)
    metrics = read_snapshot_table(spark, f"{output}/duration_evaluation").first()
    assert (
        metrics.test_events
        == sum(row.duration_ms is not None for row in predictions)
        >= 200
    )
    assert metrics.model_error <= 1.05 * metrics.baseline_error


def test_imputes_only_missing_durations(spark, tmp_path, output):
    past_events = [
        make_stored_event(NOW - DAY, duration_ms=duration)
        for duration in (1000, 1000, 2**31 - 1)
    ]
    current_events = [
        make_stored_event(duration_ms=5),
        make_stored_event(duration_ms=None, event_type="seek"),
    ]
    input_dir = write_tables(
        tmp_path / "input", page_events_raw=past_events + current_events
    )
    durations.duration_imputation(spark, input_dir, output)
    filled_rows = read_snapshot_table(spark, f"{output}/filled_events").collect()
    observed_durations = sorted(
        row.duration_ms for row in filled_rows if not row.imputed
    )
    assert observed_durations == [5, 1000, 1000, 2**31 - 1]
    assert [
        abs(row.duration_ms - 1000) <= 10 for row in filled_rows if row.imputed
    ] == [True]


def test_automation_score_flags_only_the_bot(spark):
    rng = random.Random(6)
    human_events = [
        make_stored_event(
            NOW - rng.randrange(7) * DAY + rng.randrange(240) * MINUTE,
            user_id=f"person{i}",
            event_type=rng.choice(EVENT_TYPES),
        )
        for i in range(40)
        for _ in range(rng.choice([1, 5, 20, 150]))
    ]
    bot_events = [
        make_stored_event(NOW - step * 20 * MINUTE, user_id="machine")
        for step in range(500)
    ]
    scores = automation.score_automation(
        create_df(spark, RAW_TABLE, human_events + bot_events)
    ).collect()
    assert len(scores) == 41
    assert all(0 <= row.score <= 1 for row in scores)
    assert [row.user_id for row in scores if row.automated] == ["machine"]


def test_each_injected_bug_forms_one_cluster(spark):
    clients = [{"ua": f"App/{version} (Phone {version})"} for version in range(4)]
    single_client_failures = [
        make_dead_letter(
            make_payload(duration_ms=-n, extra=clients[0]), f"check_schema:got -{n}"
        )
        for n in range(1, 41)
    ]
    all_client_failures = [
        make_dead_letter(
            make_payload(event_type=event_type, extra=client),
            f"check_event_type:'{event_type}' not allowed",
        )
        for client in clients * 5
        for event_type in ("Play", "SEEK")
    ]
    dead_letters_df = read_dead_letters(
        create_topic_df(
            spark, [*single_client_failures, *all_client_failures, b"{}", b"{", None]
        )
    )
    failure_clusters = clusters.cluster_failures(dead_letters_df).collect()
    assert {
        (row.payload_shape, row.client, row.letters) for row in failure_clusters
    } == {
        ("duration_ms is negative", "App/0", 40),
        ("event_type is wrongly cased", clusters.ANY_CLIENT, 40),
        ("no payload", "(none)", 1),
    }
