"""Run any number of data tests with one scan per relation and one large shuffle.

Running each test separately would rescan its table. Instead, each test declares which values to count, and
its failures are derived from those counts: duplicates, values outside an accepted list, and foreign keys
missing from the parent table. Counts are partially aggregated before the shuffle, and no two large relations
are joined, so skewed keys add no cost.
"""

from collections import defaultdict
from collections.abc import Container, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr
from pyspark.sql.types import IntegralType

from tallyhouse.functions.bitmaps import bit_mask, word_index
from tallyhouse.operators.estimates import same_result
from tallyhouse.operators.frames import named_columns, create_small_df, union_all
from tallyhouse.quality.checks import Check
from tallyhouse.storage.scratch import ScratchSpace

_CHECK_KEY = ("model", "column_name", "test_name")
_CHECK_COLUMNS = "model string, column_name string, test_name string, counts string, tally int, member int"
_FAILURE_COUNT_SQL = """case counts
    when 'rows' then seen[0]
    when 'values' then 1
    when 'repeats' then int(value is not null and seen[0] > 1)
    when 'orphans' then if(value is not null and seen[0] = 0, seen[member], 0)
end"""
_OBSERVATION_COLUMNS = "tally int, member int, number bigint, text string"
# Above this many candidate bitmap words, a tally falls back to counting all values. The result is the same.
_BROADCAST_WORDS = 100_000


def run_checks(
    checks: Sequence[Check],
    relations: Mapping[str, DataFrame],
    scratch: ScratchSpace | None = None,
) -> DataFrame:
    """Return one row per check, including passing checks, with its `failures` count and `status`.

    With `scratch`, which must outlive the result, ids are prefiltered using bitmaps, and only potential failures
    are reread and counted. This avoids most of the shuffle and suits relations that are cheap to scan twice.
    """
    plan = _TallyPlan(checks, relations)
    zero_counts = plan.checks.selectExpr(*_CHECK_KEY, "0L as failures")
    return (
        union_all([plan.failing_values(scratch), zero_counts])
        .groupBy(*_CHECK_KEY)
        .agg(
            *named_columns(
                failures="sum(failures)", status="if(sum(failures) = 0, 'pass', 'fail')"
            )
        )
    )


def failing_values(
    checks: Sequence[Check], relations: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each `value` failing a `unique`, `accepted_values` or `relationships` check, with its `occurrences`."""
    return _TallyPlan(checks, relations).failing_values().drop("failures")


class _Probe(NamedTuple):
    """Selects the `column` values to count from a relation's rows that match the `suspect` predicate.

    By default, all rows are counted under a single null value.
    """

    relation: str
    column: str | None = None
    suspect: str | None = None


# Probes keyed by (tally index, member index).
_Probes = dict[tuple[int, int], _Probe]


class _TallyPlan:
    """The aggregation plan for a set of checks.

    A tally is a group of probes counted together. Any members after the first reference it as their parent.
    """

    def __init__(self, checks: Sequence[Check], relations: Mapping[str, DataFrame]):
        self._relations = {
            name: relations[name] for check in checks for name in check.inputs
        }
        self._columns: dict[_Probe, DataFrame] = {}
        self._members: dict[_Probe, list[_Probe]] = {}
        rows = [
            (check.model, check.column, check.test, check.counts, *self._place(check))
            for check in checks
        ]
        self.checks = create_small_df(
            relations[checks[0].model].sparkSession, rows, _CHECK_COLUMNS
        )

    def failing_values(self, scratch: ScratchSpace | None = None) -> DataFrame:
        observations = (
            self._screened(scratch)
            if scratch
            else self._seen_by(self._probes(range(len(self._members))))
        )
        counters = ", ".join(
            f"count_if(member = {member})"
            for member in range(max(map(len, self._members.values())))
        )
        return (
            observations.groupBy("tally", "number", "text")
            .agg(
                *named_columns(
                    seen=f"array({counters})", value="coalesce(text, string(number))"
                )
            )
            .join(broadcast(self.checks), "tally")
            .selectExpr(
                *_CHECK_KEY,
                "value",
                "seen[member] as occurrences",
                f"{_FAILURE_COUNT_SQL} as failures",
            )
            .filter("failures > 0")
        )

    def _screened(self, scratch: ScratchSpace) -> DataFrame:
        """Return observations, excluding ids that the bitmaps prove are neither duplicates nor orphans."""
        tallies = dict(enumerate(self._members.values()))
        id_tallies = {
            tally
            for tally, members in tallies.items()
            if all(map(self._takes_ids, members))
        }
        candidates = scratch.table(
            _find_candidate_bitmap_words(self._seen_by(self._probes(id_tallies)))
        )
        agg_exprs = named_columns(
            words="count(*)",
            repeats="bool_or(repeats)",
            low="min(low)",
            high="max(high)",
        )
        candidate_stats = {
            row.tally: row
            for row in candidates.groupBy("tally").agg(*agg_exprs).collect()
        }
        pruned_tallies = [
            tally
            for tally, row in candidate_stats.items()
            if row.words <= _BROADCAST_WORDS
        ]

        probes = self._probes(
            ((tallies.keys() - id_tallies) | candidate_stats.keys())
            - set(pruned_tallies)
        )
        for (tally, member), probe in self._probes(pruned_tallies).items():
            # Without duplicates, all candidate ids are missing from the parent, so the parent scan can be skipped.
            if (row := candidate_stats[tally]).repeats or member:
                probes[tally, member] = probe._replace(
                    suspect=f"{probe.column} between {row.low}L and {row.high}L"
                )

        observations = self._seen_by(probes)
        is_pruned = col("tally").isin(pruned_tallies)
        return (
            observations.selectExpr("*", f"{word_index('number')} as word")
            .join(broadcast(candidates.filter(is_pruned)), ["tally", "word"], "left")
            .filter(~is_pruned | expr(f"(bits & {bit_mask('number')}) != 0"))
            .select(*observations.columns)
        )

    def _takes_ids(self, probe: _Probe) -> bool:
        return probe in self._columns and isinstance(
            self._columns[probe].schema[0].dataType, IntegralType
        )

    def _probes(self, tallies: Container[int]) -> _Probes:
        return {
            (tally, member): probe
            for tally, members in enumerate(self._members.values())
            for member, probe in enumerate(members)
            if tally in tallies
        }

    def _seen_by(self, probes: _Probes) -> DataFrame:
        by_relation = defaultdict(dict)
        for probe_key, probe in probes.items():
            by_relation[probe.relation][probe_key] = probe
        if not by_relation:
            return create_small_df(self.checks.sparkSession, [], _OBSERVATION_COLUMNS)
        return union_all(
            _extract_observations(self._relations[name], group)
            for name, group in by_relation.items()
        )

    def _place(self, check: Check) -> tuple[int, int]:
        """Register the check's probes and return its (tally index, member index)."""
        if check.query:
            self._relations[check.name] = check.query(
                *(self._relations[name] for name in check.inputs)
            )
            probe = _Probe(check.name)
        elif check.suspect:
            probe = _Probe(
                check.model,
                check.column if check.counts == "values" else None,
                check.suspect,
            )
        else:
            probe = self._whole_column(check.model, check.column)
        root_probe = self._whole_column(*check.parent) if check.parent else probe
        members = self._members.setdefault(root_probe, [root_probe])
        if probe not in members:
            members.append(probe)
        return list(self._members).index(root_probe), members.index(probe)

    def _whole_column(self, relation: str, column: str) -> _Probe:
        """Return an unfiltered probe. A view's pass-through column shares its source's probe and is counted once."""
        probe = _Probe(relation, column)
        if probe not in self._columns:
            self._columns[probe] = self._relations[relation].select(column)
        same_name_probes = (other for other in self._columns if other.column == column)
        return next(
            other
            for other in same_name_probes
            if other == probe or self._same_values(other, probe)
        )

    def _same_values(self, left: _Probe, right: _Probe) -> bool:
        return same_result(self._columns[left], self._columns[right])


def _find_candidate_bitmap_words(observations: DataFrame) -> DataFrame:
    """Return the `bits` of potentially failing ids per tally and bitmap word.

    These are the ids missing from the first member, or all ids in the word if that member has a duplicate in it.
    """
    mask = bit_mask("number")
    root_bits = f"bit_or(if(member = 0, {mask}, 0))"
    all_bits = f"bit_or({mask})"
    has_dups = f"count_if(member = 0) > bit_count({root_bits})"
    words = observations.groupBy("tally", *named_columns(word=word_index("number")))
    bits = f"if({has_dups}, {all_bits}, {all_bits} & ~{root_bits})"
    return words.agg(
        *named_columns(
            repeats=has_dups, bits=bits, low="min(number)", high="max(number)"
        )
    ).filter("bits != 0")


def _extract_observations(rows: DataFrame, probes: _Probes) -> DataFrame:
    """Return one row per input row and matching probe. Ids stay numeric because that is cheaper to group by."""
    integer_columns = {
        field.name for field in rows.schema if isinstance(field.dataType, IntegralType)
    }
    columns = [probe.column for probe in probes.values()]
    predicates = [probe.suspect for probe in probes.values()]

    def build_case_expr(alias: str, sql_type: str, values: Sequence[object]) -> str:
        cases = [
            f"when {index} then {sql_type}({value})"
            for index, value in enumerate(values)
            if value is not None
        ]
        return (
            f"case _probe {' '.join(cases)} end as {alias}"
            if cases
            else f"{sql_type}(null) as {alias}"
        )

    # Most rows match no predicate, so they use the constant array of unconditional probes.
    any_match = (
        " or ".join(f"({predicate})" for predicate in predicates if predicate)
        or "false"
    )
    matches = ", ".join(
        f"if({predicate or 'true'}, {index}, null)"
        for index, predicate in enumerate(predicates)
    )
    unconditional = ", ".join(
        str(index) for index, predicate in enumerate(predicates) if not predicate
    )
    # This filter is pushed down to the Parquet reader, which skips row groups with no matches.
    filtered_df = rows if unconditional else rows.filter(any_match)
    return (
        filtered_df.selectExpr(
            "*",
            f"explode(if({any_match}, array({matches}), array({unconditional}))) as _probe",
        )
        .filter("_probe is not null")
        .selectExpr(
            build_case_expr("tally", "int", [tally for tally, _ in probes]),
            build_case_expr("member", "int", [member for _, member in probes]),
            build_case_expr(
                "number",
                "bigint",
                [column if column in integer_columns else None for column in columns],
            ),
            build_case_expr(
                "text",
                "string",
                [None if column in integer_columns else column for column in columns],
            ),
        )
    )
