"""Restore the bodies of blanked views once their modules have been ported."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import functions as F

from tablelift.database import Database
from tablelift.operators.mutations import update_from
from tablelift.ownership import get_unported_view_owners
from tablelift.plans.post import BLANK_BODY
from tablelift.plans.step import Step
from tablelift.schema import VIEWS
from tablelift.sources.snapshots import Snapshot
from tablelift.workspace import materialize

# Table created by the step, with the `id` and `outcome` of each previously blanked view.
VIEW_RESTORATIONS = "view_restorations"


def restore_views(snapshot: Snapshot, ported_modules: Collection[str]) -> Step:
    """Build a step that restores view bodies from a `snapshot` taken before they were blanked.

    A view whose body has changed since blanking is `rewritten` and left as is. A view with an
    unported owner that is not in `ported_modules` is `waiting`. All others are `restored`.
    """
    ported_modules = sorted(set(ported_modules))

    def apply(database: Database) -> Database:
        views = database[VIEWS]
        unported_owners = get_unported_view_owners(snapshot.database)
        blanked = unported_owners.groupBy("id").agg(
            F.bool_and(F.col("module").isin(ported_modules)).alias("free")
        )
        current = views.select(
            "id", F.col("arch_db").eqNullSafe(BLANK_BODY).alias("is_blank")
        )
        outcome = F.when(~F.col("is_blank"), "rewritten").when(
            F.col("free"), "restored"
        )
        outcomes = materialize(
            current.join(blanked, "id").select(
                "id", outcome.otherwise("waiting").alias("outcome")
            )
        )
        to_restore = outcomes.filter("outcome = 'restored'")
        bodies = (
            snapshot.database[VIEWS]
            .select("id", "arch_db")
            .join(to_restore, "id", "left_semi")
        )
        views = update_from(
            views, materialize(bodies), ["id"], assume_unique=True, hot_keys=False
        )
        return database.with_tables({VIEWS: views, VIEW_RESTORATIONS: outcomes})

    return Step(
        "restore_views",
        apply,
        changes=[VIEWS],
        creates=[VIEW_RESTORATIONS],
        parameters={"earlier": snapshot.label, "ported": ported_modules},
    )
