"""Entry points for processing staged files through the bronze, silver and gold layers."""

from airstrata.plans.load import LoadResult, OnError, load_stage
from airstrata.plans.refresh import rebuild, refresh
from airstrata.sources.stage import Stage
from airstrata.sources.warehouse import Warehouse


def incremental_refresh(
    warehouse: Warehouse, stage: Stage, *, strict: bool = False
) -> LoadResult:
    """Load new files and refresh the affected periods, plus any pending from earlier runs.

    If ``strict``, invalid files and values fail the run instead of being skipped or quarantined.
    """
    load_result = load_stage(warehouse, stage, _get_error_policy(strict))
    refresh(warehouse, strict=strict)
    return load_result


def full_refresh(
    warehouse: Warehouse, stage: Stage, *, strict: bool = False
) -> LoadResult:
    """Load new files and rebuild every derived table, e.g. after transformation logic changes."""
    load_result = load_stage(warehouse, stage, _get_error_policy(strict))
    rebuild(warehouse, strict=strict)
    return load_result


def _get_error_policy(strict: bool) -> OnError:
    return OnError.ABORT_LOAD if strict else OnError.SKIP_FILE
