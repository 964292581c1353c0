"""Resumable multi-step jobs."""

from collections.abc import Callable, Mapping

from tallyhouse.storage.store import TableStore, Transaction

_UNFINISHED_RUN = "unfinished run"


def run_steps(
    store: TableStore, run_id: str, steps: Mapping[str, Callable[[Transaction], object]]
) -> None:
    """Run each step in its own transaction, which also checkpoints the step as completed.

    If the store's last run had the same `run_id` and did not finish, its completed steps are skipped. Any other
    run, including a rerun of a completed one, starts at the first step.
    """
    checkpoint = store.snapshot().marks.get(_UNFINISHED_RUN)
    completed_steps = (
        checkpoint["finished"] if checkpoint and checkpoint["run_id"] == run_id else []
    )
    for name, step in steps.items():
        if name in completed_steps:
            continue
        with store.transaction() as transaction:
            step(transaction)
            completed_steps = [*completed_steps, name]
            progress = {"run_id": run_id, "finished": completed_steps}
            transaction.marks[_UNFINISHED_RUN] = (
                None if set(completed_steps) >= set(steps) else progress
            )
