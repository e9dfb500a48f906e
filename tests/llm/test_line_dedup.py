import random
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paysieve.llm.line_dedup import (
    deletion_keys,
    remove_repeated_lines,
    is_within_edit_distance,
)
from paysieve.sources.folders import Folder
from tests.llm.brute_force import is_within, remove_duplicate_lines
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
)


def apply_random_edits(rng: random.Random, line: str, n_edits: int) -> str:
    for _ in range(n_edits):
        pos = rng.randrange(len(line) + 1)
        line = (
            line[:pos]
            + rng.choice(["", "a", "é", "😀"])
            + line[pos + rng.randrange(2) :]
        )
    return line


def corpus(seed: int, n_documents: int) -> list[str]:
    rng = random.Random(seed)
    lines = [generate_text(rng, rng.randrange(1, 6)) for _ in range(25)] + [
        "aaaaaaaa",
        "abababab",
        "",
        " ",
    ]
    return [
        "\n".join(
            apply_random_edits(rng, rng.choice(lines), rng.randrange(5))
            for _ in range(5)
        )
        for _ in range(n_documents)
    ]


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_removes_line_iff_within_edit_distance_of_earlier_line(spark, max_edits):
    long_lines = [*EDGE_CASE_TEXTS[-2:], "x" * 69_999 + "y"] if max_edits < 2 else []
    texts = [*corpus(max_edits, 80), *EDGE_CASE_TEXTS, *long_lines]
    deduplicated = remove_repeated_lines(documents(spark, texts), max_edits)
    assert collect_by_doc_id(deduplicated, "text") == remove_duplicate_lines(
        texts, max_edits
    )


def test_handles_skewed_lines_and_deletion_keys(spark, at_scale):
    texts = [f"menu\np{chr(0x4E00 + i)}\n{i * 37:x}{i * 91}" for i in range(50)]
    assert collect_by_doc_id(
        remove_repeated_lines(documents(spark, texts)), "text"
    ) == remove_duplicate_lines(texts, 1)


def test_templated_lines_write_less_than_three_times_input_size(spark, monkeypatch):
    bytes_by_path, original_write = {}, Folder.write

    def write_spy(folder, name, df):
        stored = original_write(folder, name, df)
        path = Path(folder.path.removeprefix("file:"))
        bytes_by_path[path] = sum(
            file.stat().st_size for file in path.rglob("*.parquet")
        )
        return stored

    monkeypatch.setattr(Folder, "write", write_spy)
    rng = random.Random(3)
    prefix = generate_text(rng, 30)
    lines = [f"{prefix} {generate_text(rng, 8)} thanks" for _ in range(5_000)]
    texts = [
        *lines,
        apply_random_edits(rng, lines[7], 1),
        lines[8][:-10] + "é" + lines[8][-10:],
    ]
    assert collect_by_doc_id(
        remove_repeated_lines(documents(spark, texts)), "text"
    ) == [*lines, "", ""]
    assert sum(bytes_by_path.values()) < 3 * sum(map(len, texts))
    assert sum(path.exists() for path in bytes_by_path) == 1


def test_compares_against_input_lines_and_counts_removals_by_reason(spark):
    texts = ["carton\n\nstays", "cartoon\ncarton\n\nsatys", "cartoons\nnew\nnew"]
    deduplicated = remove_repeated_lines(documents(spark, texts))
    actual = collect_by_doc_id(
        deduplicated, "text", "n_lines", "n_exact_removed", "n_near_removed"
    )
    assert actual == [
        ("carton\n\nstays", 3, 0, 0),
        ("\nsatys", 4, 1, 1),
        ("new", 3, 1, 1),
    ]


@settings(deadline=None, max_examples=300)
@given(st.text("ab😀", max_size=6), st.text("ab😀", max_size=6), st.integers(0, 3))
def test_lines_share_deletion_key_within_budget_iff_within_edit_distance(
    a, b, max_edits
):
    index_keys = {
        (key, n_deleted)
        for n_deleted, _, keys in deletion_keys(b, max_edits)
        for key in keys.tolist()
    }
    probe_keys = {
        (key, allowed_deletions)
        for n_deleted, n_shared, keys in deletion_keys(a, max_edits)
        for key in keys.tolist()
        for allowed_deletions in range(max_edits - n_deleted + n_shared + 1)
    }
    assert (
        bool(probe_keys & index_keys)
        == is_within_edit_distance(a, b, max_edits)
        == is_within(a, b, max_edits)
    )
