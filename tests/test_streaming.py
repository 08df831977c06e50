import json
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest
from riskframe.queries import scoring
from riskframe.sources.storage import create_local_dataframe
from tests import brute_force
from tests.support import assert_same_rows, connect, records


def expected_responses(data_dir: str, switch_at: datetime | None = None) -> list[dict]:
    rows = brute_force.load_new_payments(data_dir)
    versions = brute_force.registry(data_dir)
    before = brute_force.served(versions)
    after = before | {
        "leafwise": v
        for v in versions
        if v["model_name"] == "leafwise" and "challenger" in v["aliases"]
    }
    responses = []
    for request in records(data_dir, "score_requests"):
        phase = 2 if switch_at and request["received_at"] >= switch_at else 1
        responses.append(
            request
            | {"wave": phase}
            | brute_force.expected_response(
                request, rows, before if phase == 1 else after
            )
        )
    return responses


def test_requests_are_served_and_audited_exactly_once(spark, tiny_dir, tmp_path):
    expected = expected_responses(tiny_dir)
    responses = scoring.serve_request_stream(spark, tiny_dir, str(tmp_path))
    assert_same_rows(
        responses, [map(response.get, responses.columns) for response in expected]
    )

    audit_columns = (
        "request_id",
        "TransactionID",
        "probability",
        "is_fraud",
        "served_model",
        "overrides_used",
    )
    scored = [
        row | {"probability": round(row["probability"], 6)}
        for row in expected
        if row["status"] == "ok"
    ]
    audit_log = scoring.scoring_audit_log(spark, tiny_dir, str(tmp_path))
    assert_same_rows(
        audit_log, [(*map(response.get, audit_columns), False) for response in scored]
    )
    audit_lines = [
        line
        for path in (tmp_path / "audit").rglob("*.json")
        for line in path.read_text().splitlines()
    ]
    assert list(json.loads(audit_lines[0])) == audit_log.columns


def test_model_switch_takes_effect_between_stream_phases(spark, tiny_dir):
    responses = scoring.stream_model_switch(spark, tiny_dir)
    expected = expected_responses(tiny_dir, datetime(2025, 3, 16, tzinfo=UTC))
    assert_same_rows(
        responses, [map(response.get, responses.columns) for response in expected]
    )
