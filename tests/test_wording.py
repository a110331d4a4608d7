"""Edits between versions: as short as possible, and exact when replayed."""

from __future__ import annotations

import random

import pytest

from tests.tables import ts, write_tables
from vitrina.operators.wording import changes, pieces
from vitrina.plans import revisions
from vitrina.plans.revisions import review_change_log, revision_history_intervals


def least_edit(a: list, b: list) -> int:
    """Pieces removed and added, by the usual table of all prefixes."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        row, above = [i + 1], row
        for j, y in enumerate(b):
            row.append(above[j] if x == y else 1 + min(above[j + 1], row[j]))
    return row[-1]


def replay(before: list[str], edit: list) -> list[str]:
    out, at = [], 0
    for change in edit:
        position, removed, added = change["position"], change["removed"], change["added"]
        assert before[position:position + len(removed)] == removed and (removed or added)
        out += before[at:position] + added
        at = position + len(removed)
    return out + before[at:]


def test_pieces_join_to_the_text():
    for text in ["", " ", "a", " a", "a  b\n", "\t\r\nx y z", "a b c"]:
        assert "".join(pieces(text)) == text
    assert pieces(" one  two\nthree ") == [" ", "one  ", "two\n", "three "]
    assert pieces(None) == []


@pytest.mark.parametrize("most_bits", [1, 40, 1 << 30])
def test_edits_are_shortest(most_bits, monkeypatch):
    monkeypatch.setattr("vitrina.operators.wording.shared.__defaults__", (most_bits,))
    pick = random.Random(most_bits)
    for _ in range(400):
        a, b = (pick.choices("abcd"[:pick.randint(1, 4)], k=pick.randint(0, 14)) for _ in range(2))
        edit = changes(a, b)
        assert replay(a, edit) == b
        assert sum(len(c["removed"]) + len(c["added"]) for c in edit) == least_edit(a, b)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_changes_rebuild_every_version(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    log = {r.revision_id: r for r in review_change_log(spark, data_dir).collect()}
    versions = revision_history_intervals(spark, data_dir).collect()
    assert len(log) == len(versions)
    by_review = {}
    for v in sorted(versions, key=lambda v: (v.valid_from, v.revision_id)):
        edit = log[v.revision_id]
        text = replay(by_review.get(v.review_id, []), edit.changes)
        assert "".join(text) == (v.content or "") and edit.review_id == v.review_id
        assert edit.added_words == sum(len(c.added) for c in edit.changes)
        assert edit.removed_words == sum(len(c.removed) for c in edit.changes)
        by_review[v.review_id] = text


def test_changes_with_repeated_ids_and_nulls(spark, tmp_path, monkeypatch):
    ordered, with_earlier = [], revisions.with_earlier
    monkeypatch.setattr(revisions, "with_earlier", lambda df, *args: ordered.append(df.columns) or with_earlier(df, *args))
    first, second, third = (ts(f"2024-01-0{day}") for day in (1, 2, 3))
    rows = [(1, 7, "a b", first), (1, 7, "a b", first), (2, 7, None, second), (3, 7, "a c", third), (None, 7, "a d", third),
            (4, None, "x", first), (5, None, "x y", second), (6, 8, "late", None),
            (9, 8, "new", second), (9, 8, "old", first), (10, 8, "old one", third)]
    log = {r.revision_id: r for r in review_change_log(spark, write_tables(spark, str(tmp_path / "t"), {"review_revs": rows})).collect()}
    edits = {k: (r.review_id, *[(c.position, c.removed, c.added) for c in r.changes]) for k, r in log.items()}
    assert edits == {1: (7, (0, [], ["a ", "b"])), 2: (7, (0, ["a ", "b"], [])), None: (7, (0, [], ["a ", "d"])), 3: (7, (1, ["d"], ["c"])),
                     4: (None, (0, [], ["x"])), 5: (None, (0, ["x"], ["x ", "y"])),
                     9: (8, (0, [], ["old"])), 10: (8, (0, ["old"], ["old ", "one"]))}
    assert ordered and not any("content" in columns for columns in ordered)  # texts needn't be sorted into histories
