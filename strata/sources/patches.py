"""Merge-on-read patches, which update a few keys of a large table without rewriting it.

Existing data folders are left unchanged, and a short key list masks their superseded rows, like equality deletes.
The current rows for those keys are stored in one small folder that each subsequent patch replaces. Once cumulative
patch writes would exceed a set fraction of the table, the next change does a full rewrite and drops the key list.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.columns import quote_identifiers, without
from strata.operators.keyed import null_safe_join
from strata.operators.skew import measure_skew, split_by_changed_keys
from strata.sources.tables import Patch, Table, TableVersion

# Readers broadcast the list of patched keys, so its size is capped.
MAX_PATCHED_KEYS = 1_000_000
# Maximum cumulative patch writes, as a fraction of the table's row count, before a full rewrite.
_MAX_PATCH_RATIO = 0.25


@dataclass(frozen=True)
class Split:
    """The existing rows that a change must rewrite, each labelled with its part in ``PART_COLUMN``.

    Attributes:
        touched: all rows for the changed keys.
        carried: rows for other keys, to be rewritten unchanged.
        stage_patch: stages the patched keys and returns the ``Patch`` for ``Table.publish``; None for a full rewrite.
    """

    touched: DataFrame
    carried: DataFrame
    stage_patch: Callable[[], Patch | None] = lambda: None


def can_patch(
    base: TableVersion,
    parts: Sequence[str],
    keys: Sequence[str],
    stored_count: int,
    change_count: int,
) -> bool:
    """Return whether the change is within the patch size limits and compatible with any existing patch."""
    base_patch = base.patch or Patch(list(keys), "", [])
    if base_patch.keys != list(keys) or not set(base_patch.masked) <= set(
        base.folders(parts)
    ):
        return False
    key_count = base_patch.key_count + change_count
    return (
        key_count <= MAX_PATCHED_KEYS
        and base_patch.keys_written + key_count <= _MAX_PATCH_RATIO * stored_count
    )


def split_by_change(
    table: Table,
    base: TableVersion,
    parts: Sequence[str],
    stored_count: int,
    changes_df: DataFrame,
    change_count: int,
    keys: Sequence[str],
    exact: bool = False,
) -> Split:
    """Split the ``stored_count`` rows of ``parts`` by whether their key has a null-safe match in ``changes_df``.

    Unless ``exact`` is set, ``touched`` may include rows for unchanged keys when that avoids a join.
    """
    stored_df = table.read_labelled(base, parts)
    changed_keys_df = changes_df.select(*quote_identifiers(keys)).distinct()
    if not can_patch(base, parts, keys, stored_count, change_count):
        affected_df, unchanged_df = split_by_changed_keys(
            stored_df, stored_count, changes_df, change_count, keys
        )
        if not exact:
            return Split(affected_df, unchanged_df)
        skew = measure_skew(affected_df, keys)
        unmatched_df = skew.lookup(affected_df, changed_keys_df, "left_anti")
        return Split(
            skew.lookup(affected_df, changed_keys_df, "left_semi"),
            unmatched_df.union(unchanged_df),
        )

    base_patch = base.patch or Patch(list(keys), "", base.folders(parts))
    unmasked_version = replace(
        base,
        parts={
            part: without(base.folders([part]), base_patch.masked) for part in parts
        },
    )

    def stage_patch() -> Patch:
        patched_keys_df = (
            changed_keys_df.union(table.patched_keys(base)).distinct()
            if base.patch
            else changed_keys_df
        )
        key_count = base_patch.key_count + change_count
        folder = table.stage(patched_keys_df).folder
        return replace(
            base_patch,
            key_folder=folder,
            key_count=key_count,
            keys_written=base_patch.keys_written + key_count,
        )

    return Split(
        null_safe_join(stored_df, F.broadcast(changed_keys_df), keys, "left_semi"),
        null_safe_join(
            table.read_labelled(unmasked_version, parts),
            F.broadcast(changed_keys_df),
            keys,
            "left_anti",
        ),
        stage_patch,
    )
