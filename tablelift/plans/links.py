"""Create access group links from staged records that reference groups by symbolic name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelift.database import Database
from tablelift.operators.references import (
    LINK_KEY,
    add_links,
    get_record_ids,
    resolve_link_endpoints,
    validate_links,
)
from tablelift.plans.step import Step
from tablelift.schema import GROUP_LINKS, GROUP_MODEL, REGISTRY, STAGED_RECORDS
from tablelift.workspace import materialize

UNRESOLVED_REQUESTS = "unresolved_requests"


def get_link_requests(staged: DataFrame) -> DataFrame:
    """Return the staged requests for group `(module, name)` to imply `(ref_module, ref_name)`."""
    requests = staged.filter(F.col("model") == GROUP_MODEL)
    return requests.select("record_id", "module", "name", "ref_module", "ref_name")


def resolve_link_requests(database: Database) -> DataFrame:
    """Return the link requests with `gid` and `hid`, each null if its group is not registered."""
    group_ids = get_record_ids(database[REGISTRY], GROUP_MODEL)
    return resolve_link_endpoints(
        get_link_requests(database[STAGED_RECORDS]), group_ids
    )


def link_staged_groups(*, strict: bool = False) -> Step:
    """Build a step that inserts the requested links that do not exist yet.

    Requests with an unresolved endpoint go to `UNRESOLVED_REQUESTS`, or fail the step if `strict`.
    """

    def apply(database: Database) -> Database:
        accepted, rejected = validate_links(
            materialize(resolve_link_requests(database)), strict=strict
        )
        links = add_links(database[GROUP_LINKS], accepted.select(*LINK_KEY))
        return database.with_tables({GROUP_LINKS: links, UNRESOLVED_REQUESTS: rejected})

    return Step(
        "link_staged_groups",
        apply,
        changes=[GROUP_LINKS],
        reads=[REGISTRY, STAGED_RECORDS],
        creates=[UNRESOLVED_REQUESTS],
        parameters={"strict": strict},
    )
