import struct
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallyhouse.llm import queries
from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.records.encoding import Encoder
from tallyhouse.llm.records.files import read_records, shuffle_index, write_records
from tallyhouse.llm.records.framing import (
    CorruptRecordError,
    encode_record,
    decode_record,
)
from tests.comparing import rows_of
from tests.llm.corpora import documents, random_text, with_clashing_columns


def reference_token_ids(
    tokenizer_file: str, texts: list[str | None]
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 0] for encoding in encodings]


def records_in(file: Path) -> list[tuple]:
    """Read a file's records sequentially using their length prefixes, without the index."""
    data, records = file.read_bytes(), []
    while data:
        size = 16 + struct.unpack_from("<Q", data)[0]
        doc_id, ids = decode_record(data[:size])
        records.append((doc_id, ids.tolist()))
        data = data[size:]
    return records


def test_record_framing_matches_expected_bytes():
    def masked_crc(data: bytes) -> bytes:
        bits = f"{zlib.crc32(data):032b}"
        return struct.pack("<I", (int(bits[-15:] + bits[:-15], 2) + 0xA282EAD8) % 2**32)

    length = b"\x0e" + bytes(7)
    payload = b"\x02\x01\x07" + bytes(7) + b"\x01\x02\x00\x00"
    assert encode_record(7, np.array([513, 0], "<u2")) == length + masked_crc(
        length
    ) + payload + masked_crc(payload)
    doc_id, ids = decode_record(encode_record(None, np.array([70_000], "<u4")))
    assert (doc_id, ids.tolist()) == (None, [70_000])


def test_detects_bit_flip_or_truncation_at_any_offset():
    # Simulate corruption by truncating the record or flipping a bit.
    record = encode_record(-3, np.arange(9, dtype="<u2"))
    for offset in range(len(record)):
        for corrupted in (
            record[:offset],
            record[:offset] + bytes([record[offset] ^ 4]) + record[offset + 1 :],
        ):
            with pytest.raises(CorruptRecordError):
                decode_record(corrupted)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_full_text_tokenization(tokenizer_file, chance, name):
    file = str(Path(tokenizer_file).with_name(name))
    fragments = [
        *" \n\t\r.,'!7aé中 \u0085 \x1c\x00😀",
        "  ",
        "\n\n",
        "'s",
        "'ll",
        "word",
        "...",
        "<|endoftext|>",
    ]
    texts = [
        "".join(chance.choices(fragments, k=chance.randrange(25))) for _ in range(3000)
    ]
    encoder = Encoder(Path(file).read_text(), end_id=0)
    for batch in (texts[:1500], texts[1500:], [""]):
        assert [
            ids.tolist() for ids in encoder.encode(pa.array(batch))
        ] == reference_token_ids(file, batch)


def test_edge_case_rows_round_trip_in_sequential_and_shuffled_order(
    scattered, chance, tokenizer_file, tmp_path
):
    rows = [(key, random_text(chance, chance.randrange(60))) for key in range(-5, 120)]
    rows += [
        (120, None),
        (121, ""),
        (122, "twice"),
        (122, "twice"),
        (2**40, random_text(chance, 300_000)),
        (None, "no id"),
    ]
    expected = list(
        zip(
            [key for key, _ in rows],
            reference_token_ids(tokenizer_file, [text for _, text in rows]),
        )
    )
    output_dir = str(tmp_path / "token records")
    docs_df = with_clashing_columns(
        documents(scattered, chance.sample(rows, len(rows)))
    )
    index_df = write_records(docs_df, output_dir, tokenizer_file, file_bytes=1500)

    files = sorted(Path(output_dir).glob("*.records"))
    assert (
        len(files) > 10
        and [record for file in files for record in records_in(file)] == expected
    )
    token_offsets = np.cumsum([0, *(len(ids) for _, ids in expected)])
    assert rows_of(index_df, "record", "start") == list(enumerate(token_offsets[:-1]))

    shuffled, same_seed, other_seed = (
        read_records(shuffle_index(index_df, seed), output_dir).collect()
        for seed in (1, 1, 2)
    )
    assert shuffled == same_seed != other_seed and shuffled != sorted(shuffled)
    assert [(row.doc_id, row.ids) for row in sorted(shuffled)] == expected


def test_reports_corrupt_file_and_rejects_existing_output(
    spark, tokenizer_file, tmp_path
):
    output_dir = str(tmp_path / "records")
    docs_df = documents(spark, [(1, "some text")])
    index_df = write_records(docs_df, output_dir, tokenizer_file)
    with pytest.raises(FileExistsError):
        write_records(docs_df, output_dir, tokenizer_file)

    [file] = Path(output_dir).glob("*.records")
    file.write_bytes(file.read_bytes()[:-1])
    with pytest.raises(Exception, match=f"byte 0 of {file.name}"):
        read_records(index_df, output_dir).collect()


def test_handles_empty_input(spark, tokenizer_file, tmp_path):
    assert queries.write_and_audit_records(
        documents(spark, []), str(tmp_path / "records")
    ).isEmpty()
    assert not list(tmp_path.rglob("*.records"))


def test_matches_reference_on_sample_corpus(spark, sample_dir, tokenizer_file):
    doc_ids, texts = zip(
        *rows_of(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    )
    expected, start = [], 0
    for doc_id, ids in zip(doc_ids, reference_token_ids(tokenizer_file, texts)):
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        start += len(ids)
    assert rows_of(queries.token_records(spark, sample_dir)) == expected
