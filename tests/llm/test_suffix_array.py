import hashlib
import re
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.corpus import select_with_key, read_table, raw_text_bytes
from tallyhouse.llm.suffix_array import edges
from tallyhouse.llm.suffix_array.anchors import find_candidate_spans
from tallyhouse.llm.suffix_array.dedup import remove_repeated_spans
from tallyhouse.llm.suffix_array.doubling import find_repeated_prefixes
from tallyhouse.llm.suffix_array.ranking import rank_duplicate_keys
from tallyhouse.operators.frames import create_small_df
from tallyhouse.storage.scratch import ScratchSpace
from tests.comparing import rows_of
from tests.llm.corpora import documents, random_text, with_clashing_columns


def brute_force_deduplicate(
    texts: list[str | None], length: int
) -> dict[str | None, tuple[list, bytes]]:
    """Return the removed spans and remaining bytes of each text by counting every window of `length` bytes."""
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(
        data[start : start + length]
        for data in encoded_texts
        for start in range(len(data) - length + 1)
    )
    results = {}
    for text, data in zip(texts, encoded_texts):
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if counts[data[start : start + length]] > 1:
                duplicate_mask[start : start + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        results[text] = spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
    return results


def assert_matches_brute_force(docs_df, length: int) -> list:
    result = remove_repeated_spans(docs_df, length).collect()
    expected = brute_force_deduplicate([row.text for row in docs_df.collect()], length)
    assert len(result) == docs_df.count()
    for row in result:
        assert ([tuple(span) for span in row.removed_spans], row.kept) == expected[
            row.text
        ]
    return result


def test_handles_edge_case_rows_and_repeats_at_length_threshold(scattered, chance):
    exact, short, duplicated, edited = (random_text(chance, 300) for _ in range(4))
    self_repeat = random_text(chance, 60)
    split_text = random_text(chance, 60)[:240]
    texts = [
        *(
            f"1{exact[:200]}2",
            f"3{exact[:200]}4",
            f"5{short[:199]}6",
            f"7{short[:199]}8",
        ),
        *(
            duplicated,
            duplicated,
            edited,
            f"{edited[:400]}#{edited[401:650]}#{edited[650:]}",
        ),
        *(
            f"{self_repeat}|{random_text(chance, 30)}|{self_repeat}",
            split_text,
            split_text[:120],
            split_text[120:],
        ),
        *("a" * 200, "b" * 201, "ab" * 5000, "é" * 99 + "è", "ж" + "é" * 150),
        *(None, "", random_text(chance, 40_000) + exact[500:900]),
    ]
    duplicate_row = (50, random_text(chance, 80))
    rows = [
        *enumerate(texts),
        duplicate_row,
        duplicate_row,
        (50, random_text(chance, 80)),
        (None, short[300:600]),
        (None, short[350:700]),
    ]
    result = assert_matches_brute_force(
        with_clashing_columns(documents(scattered, rows)), 200
    )

    removed_bytes = {
        row.doc_id: len((row.text or "").encode()) - len(row.kept) for row in result
    }
    assert [removed_bytes[doc_id] for doc_id in (0, 2, 9, 12, 13)] == [
        200,
        0,
        0,
        0,
        201,
    ]
    assert {(row.start, row.rank, row.key_id) for row in result} == {("mine",) * 3}


@pytest.mark.parametrize(
    ("length", "crowd"),
    [(16, 2**14), (23, 0)],
    ids=["cores together", "windows dealt singly"],
)
def test_matches_brute_force_on_small_alphabet_texts(
    scattered, chance, monkeypatch, length, crowd
):
    monkeypatch.setattr(edges, "CROWD_WINDOWS", crowd)
    monkeypatch.setattr(edges, "BUCKET_WINDOWS", 500)
    texts = [
        "".join(chance.choices("ab", (4, 1), k=chance.randrange(120)))
        for _ in range(150)
    ]
    result = assert_matches_brute_force(
        documents(scattered, list(enumerate(texts))), length
    )
    assert any(len(row.removed_spans) > 1 for row in result)


def test_prefix_doubling_finds_repeated_span_except_boundaries(spark, chance):
    passage = random_text(chance, 1000)
    docs_df = documents(
        spark,
        [
            (1, random_text(chance, 100) + passage),
            (2, passage + random_text(chance, 100)),
        ],
    )
    texts_df = select_with_key(docs_df, raw_text_bytes().alias("text"))
    with ScratchSpace(spark) as scratch:
        repeats_df = find_repeated_prefixes(
            texts_df, find_candidate_spans(texts_df, 200, scratch), 200, scratch
        )
        [_, (_, start, stop)] = rows_of(repeats_df, "key_id", "start", "stop")
    assert 0 <= start < 200 and len(passage) - 300 < stop <= len(passage)


def test_ranks_follow_key_order_when_hot_key_spans_partitions(scattered):
    keys = (
        [b"hot"] * 300
        + [b"%03d" % (number // 2) for number in range(200)]
        + [b"z%d" % n for n in range(90)]
    )
    keys_df = create_small_df(scattered, enumerate(keys), "position long, key binary")
    with ScratchSpace(scattered) as scratch:
        ranked = rows_of(rank_duplicate_keys(keys_df, ["key"], ["position"], scratch))

    assert [position for position, _ in ranked] == list(range(500))
    pairs = sorted({(rank, keys[position]) for position, rank in ranked})
    assert [key for _, key in pairs] == sorted(set(keys[:500])) and len(
        dict(pairs)
    ) == len(pairs)


def test_distinguishes_windows_with_hash_collisions():
    data = np.frombuffer(b"abcabdabcabd", np.uint8)
    representatives = edges.find_representative_windows(
        data, np.arange(0, 12, 3), np.zeros(4, np.int64), 3
    )
    assert (
        representatives[0]
        == representatives[2]
        != representatives[1]
        == representatives[3]
    )


def test_handles_empty_input_and_rejects_length_below_minimum(spark):
    assert remove_repeated_spans(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="length"):
        remove_repeated_spans(documents(spark, []), 5)


def test_matches_reference_on_sample_corpus(spark, sample_dir):
    texts = dict(rows_of(read_table(spark, sample_dir, "documents"), "doc_id", "text"))
    results = brute_force_deduplicate(list(texts.values()), 200)
    expected = []
    for doc_id, text in texts.items():
        (spans, deduplicated), size = results[text], len(text.encode())
        expected.append(
            (
                doc_id,
                size,
                size - len(deduplicated),
                len(spans),
                hashlib.sha256(deduplicated).hexdigest(),
            )
        )
    assert rows_of(queries.suffix_array_dedup(spark, sample_dir)) == expected
