"""Pseudonymize the PII in a corpus. Tasks share only the secret, so no shuffle or lookup table is needed."""

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from tallyhouse.llm.corpus import map_texts, temp_column_name, sanitize_text
from tallyhouse.llm.pii.feistel import FeistelPermutation
from tallyhouse.llm.pii.formats import PII_FORMATS, PREFILTER_PATTERN

_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())]
)
_RESULT_TYPE = pa.struct([("text", pa.string()), ("pseudonyms", pa.list_(_SPAN_TYPE))])
_RESULT_DDL = "text string, pseudonyms array<struct<kind string, start int, stop int>>"


def pseudonymize(documents: DataFrame, secret: bytes) -> DataFrame:
    """Replace the PII in `text` and add a `pseudonyms` column with the kind and character span of each replacement.

    Covers payment cards, IBANs, US social security numbers, phone numbers, IPv4 addresses, dates, email addresses
    and credentials. Invalid dates and numbers that fail checksum or range validation are left unchanged. For a given
    `secret`, the mapping is deterministic across documents and runs, and distinct values of the same format get
    distinct pseudonyms.

    Null and empty texts are returned unchanged, with no pseudonyms. Each row is processed independently, regardless
    of its id. Empty input produces empty output.
    """
    return _rewrite_documents(documents, FeistelPermutation(secret))


def restore(documents: DataFrame, secret: bytes) -> DataFrame:
    """Reverse `pseudonymize`. All values are restored, although leading zeros in dates may differ."""
    return _rewrite_documents(documents, FeistelPermutation(secret, backward=True))


def rewrite_text(
    text: str, permutation: FeistelPermutation
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the rewritten text and a (kind, start, stop) span for each pseudonym."""
    parts = []
    spans = []
    input_offset = 0
    output_offset = 0
    for kind, match, pseudonym in _find_valid_matches(text, permutation):
        output_offset += match.start() - input_offset
        parts += [text[input_offset : match.start()], pseudonym]
        spans.append((kind, output_offset, output_offset + len(pseudonym)))
        input_offset = match.end()
        output_offset = output_offset + len(pseudonym)
    return "".join([*parts, text[input_offset:]]), spans


def _find_valid_matches(
    text: str, permutation: FeistelPermutation
) -> Iterator[tuple[str, re.Match, str]]:
    """Yield (kind, match, pseudonym) for each valid, non-overlapping match.

    PII values never span lines, so only lines that match the prefilter are searched.
    """
    prefilter, line_end = re.compile(PREFILTER_PATTERN), 0
    while prefilter_match := prefilter.search(text, line_end):
        cursor = text.rfind("\n", 0, prefilter_match.start()) + 1
        line_end = text.find("\n", prefilter_match.start()) % (len(text) + 1)
        matches = [
            (pii_format, match)
            for pii_format in PII_FORMATS
            for match in pii_format.pattern.finditer(text, cursor, line_end)
        ]
        for pii_format, match in sorted(
            matches, key=lambda candidate: candidate[1].start()
        ):
            if match.start() >= cursor and (
                pseudonym := pii_format.rewrite(match, permutation)
            ):
                yield pii_format.kind, match, pseudonym
                cursor = match.end()


def _rewrite_documents(
    documents: DataFrame, permutation: FeistelPermutation
) -> DataFrame:
    def rewrite_batch(texts: pa.Array) -> pa.Array:
        """Rewrite the texts that match the prefilter. The rest are neither decoded nor sent back to the JVM."""
        results = [(None, [])] * len(texts)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, PREFILTER_PATTERN)
        ).to_pylist():
            results[row] = rewrite_text(texts[row].as_py(), permutation)
        return pa.array(results, _RESULT_TYPE)

    result_col = temp_column_name()
    output_cols = {
        "text": coalesce(col(result_col)["text"], "text"),
        "pseudonyms": col(result_col)["pseudonyms"],
    }
    return (
        documents.withColumn(
            result_col, map_texts(sanitize_text(), rewrite_batch, _RESULT_DDL)
        )
        .withColumns(output_cols)
        .drop(result_col)
    )
