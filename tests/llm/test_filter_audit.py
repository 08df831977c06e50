import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from riskframe.llm import frames, queries, queries_sql
from riskframe.llm.filter_audit import (
    REPEATED_TEXT,
    audit_orders,
    failure_masks,
    order_costs,
    removal_steps,
)
from riskframe.sources.storage import create_local_dataframe
from tests.llm.support import (
    documents,
    edge_case_documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, connect, physical_plan

CONDITIONS = list(queries.AUDITED_FILTERS.values())


def failed_filter_codes(row: tuple, rows: list[tuple]) -> set[str]:
    doc_id, text = row[0], row[1] or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    failures = {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": re.search("[#$%&*|]", text),
        "E": any(
            None not in (other_id, doc_id)
            and other_id < doc_id
            and (other_text or "") == text
            for other_id, other_text, _ in rows
        ),
    }
    return {code for code, failed in failures.items() if failed}


def reference_filter_audit(
    rows: list[tuple], good: set[int], toxic: set[int]
) -> list[tuple]:
    """Compute the expected audit rows by applying the filters sequentially in every order."""
    evaluated = [(row[2] or "", row[0], failed_filter_codes(row, rows)) for row in rows]
    steps, total_removed = [], Counter()
    for source in {source for source, *_ in evaluated}:
        source_docs = [
            (doc_id, failed)
            for doc_source, doc_id, failed in evaluated
            if doc_source == source
        ]
        for order in permutations("ABCDE"):
            remaining = source_docs
            for step, code in enumerate(order, 1):
                removed_ids = [doc_id for doc_id, failed in remaining if code in failed]
                remaining = [doc for doc in remaining if code not in doc[1]]
                redundant = sum(code in failed for _, failed in source_docs) - len(
                    removed_ids
                )
                unique_fails = sum(failed == {code} for _, failed in source_docs)
                removed_by_label = [
                    sum(doc_id in labelled_ids for doc_id in removed_ids)
                    for labelled_ids in (good, toxic)
                ]
                steps.append(
                    (
                        source,
                        "".join(order),
                        step,
                        len(remaining),
                        len(removed_ids),
                        redundant,
                        unique_fails,
                        *removed_by_label,
                        code,
                    )
                )
                total_removed[source, code] += len(removed_ids)
    return [(*fields, total_removed[fields[0], code], code) for *fields, code in steps]


def test_filter_interactions_matches_sql(spark, data_dir):
    expected = connect(data_dir).sql(queries_sql.FILTER_INTERACTIONS).to_arrow_table()
    assert_same_rows(queries.filter_interactions(spark, data_dir), expected)


@pytest.mark.parametrize("broadcast_groups", [0, 100])
def test_audit_matches_reference_on_edge_cases_and_skewed_text(
    spark, many_partitions, monkeypatch, broadcast_groups
):
    monkeypatch.setattr(frames, "BROADCAST_GROUPS", broadcast_groups)
    monkeypatch.setattr(frames, "MIN_ROWS_PER_SALT", 5)
    diverse_text = " ".join(f"word{i}" for i in range(65))
    # Synthetic texts on both sides of each filter threshold.
    boundary_texts = [
        diverse_text + " word0" * 35,
        diverse_text + " word0" * 36,
        "A" + "é😀" * 9 + "x",
        "A" + "😀" * 18,
        "a|b",
        diverse_text,
    ]
    boundary_texts += [" ".join(diverse_text.split()[:count]) for count in (49, 50)]
    rows = [
        *edge_case_documents(),
        *((10 + i, text, "web") for i, text in enumerate(boundary_texts)),
        (None, diverse_text, "é"),
    ]
    rows += [
        (100 + i, generate_text(1) + " #", ("web", "books")[i % 2]) for i in range(40)
    ]
    labels = [
        (4, 1, 0),
        (4, 1, 1),
        (11, 1, None),
        (100, None, 1),
        (101, 1, 1),
        (None, 1, 1),
        (999, 1, 1),
    ]
    labels = with_clashing_columns(
        create_local_dataframe(spark, labels, "doc_id bigint, quality int, toxic int")
    )

    audit = audit_orders(
        failure_masks(documents(spark, rows), CONDITIONS),
        "ABCDE",
        labels,
        queries.AUDITED_LOSSES,
    )
    assert_same_rows(
        audit, reference_filter_audit(rows, good={4, 11, 101}, toxic={4, 100, 101})
    )


def test_removal_step_is_position_of_first_failed_filter():
    failures = np.array([[0, 0, 0], [1, 0, 0], [0, 1, 1]], bool)
    positions = np.array([[0, 2], [1, 0], [2, 1]])
    assert removal_steps(failures, positions).tolist() == [[3, 3], [0, 2], [1, 0]]


def test_custom_filters_work_without_labels_and_treat_null_as_pass(spark):
    masks = failure_masks(
        documents(spark, [(1, "a"), (2, "a b"), (3, "")]),
        ["size(words) < 2", "get(words, 0) = 'a'"],
    )
    assert "Exchange" not in physical_plan(masks)
    audit = audit_orders(masks, ["short", "plain"], separator=">").where("step = 1")
    expected = [("short>plain", 2, 1, 3), ("plain>short", 2, 1, 3)]
    assert_same_rows(
        audit.select("filter_order", "removed", "unique_fails", "shapley"), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        audit_orders(
            failure_masks(documents(spark, []), [REPEATED_TEXT]), ["copy"]
        ).collect()
        == []
    )


@pytest.mark.parametrize("names", ["", "AA", "ABCDEFGHI"])
def test_rejects_empty_duplicate_or_too_many_filters(spark, names):
    with pytest.raises(ValueError):
        audit_orders(documents(spark, []), names)


def test_order_costs_count_checks_up_to_first_failure(spark):
    rows = edge_case_documents()
    filter_costs = {"A": 0.5, "E": 20}
    check_counts, total_costs = Counter(), Counter()
    for row in rows:
        failed = failed_filter_codes(row, rows)
        for order in map("".join, permutations("ABCDE")):
            evaluated = order[: min(map(order.index, failed), default=4) + 1]
            check_counts[row[2] or "", order] += len(evaluated)
            total_costs[row[2] or "", order] += sum(
                filter_costs.get(code, 1) for code in evaluated
            )
    audit = audit_orders(failure_masks(documents(spark, rows), CONDITIONS), "ABCDE")
    assert_same_rows(
        order_costs(audit, filter_costs),
        [(*key, check_counts[key], float(total_costs[key])) for key in check_counts],
    )
