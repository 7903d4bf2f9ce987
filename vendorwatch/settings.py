"""Job parameters and the shared working folder.

Every threshold of the audit and ingest rules is a field with the value the
rules were defined with as its default, so a caller can change one without
touching code.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import tempfile
from dataclasses import dataclass, field

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class AuditSettings:
    """Parameters of the audit lists."""

    as_of: dt.date = dt.date(2027, 1, 1)  # evaluation date of every age and gap
    last_n: int = 5  # newest inspections judged per item or family
    gap_days: int = 90  # idle days that make a vendor overdue
    lookback_days: int = 365 * 5  # window for counting an item's inspections
    stale_days: int = 180  # age after which an item is stale
    reject_code: str = "Functional"  # reject code listed by functional_rejects
    excluded_item_keys: tuple[str, ...] = ()  # item keys never listed as functional rejects
    online_prefix: str = "QIM"  # path prefix of online inspections
    inspected: tuple[str, ...] = ("A", "R")  # passed and failed results
    exempt: tuple[str, ...] = ("G", "W")  # results exempt from inspection


@dataclass(frozen=True)
class IngestSettings:
    """Parameters of the ingest job."""

    start: dt.date = dt.date(2022, 1, 1)  # first export date considered
    mark: int = 93995  # highest inspection number loaded by the previous run
    # Inspection numbers never loaded.
    excluded_ids: tuple[int, ...] = (7923, 1, 125824)
    # Inspector accounts whose inspections are never loaded (regex, case-sensitive).
    excluded_inspectors: str = "Test Account|Training Login"
    # Workflow phases of a live defect report.
    live_phases: tuple[str, ...] = (
        "Completed",
        "Functional Review",
        "Clinical Review",
        "Disposition",
        "Verification",
    )
    online_path: str = "QIM"  # path written on ingested online rows
    division_prefix: str = "Division "  # text removed from division names
    item_width: int = 5  # item numbers of fewer digits are zero-padded to this width
    extras: tuple[str, ...] = field(default=("document_links", "item_type", "combine_inspection"))


AUDIT = AuditSettings()
INGEST = IngestSettings()


_LOCAL_ROOTS: dict[int, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for durable intermediate state.

    This is the cluster's ``spark.checkpoint.dir``, or else the folder the
    context was given with ``setCheckpointDir`` (which is per context, so
    state kept there is not found again by a later session). When the session
    names neither, one local folder is made per Spark context, but only if it
    runs in one process; executors elsewhere could not see that folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = _LOCAL_ROOTS.get(id(sc))
        if root is None:
            root = tempfile.mkdtemp(prefix="vendorwatch-")
            _LOCAL_ROOTS[id(sc)] = root
    return root


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A stable folder under the checkpoint root for one job's state and outputs."""
    return os.path.join(checkpoint_root(spark), *parts)


def run_key(*values: object) -> str:
    """A short stable name for a job's inputs, so different inputs never share state."""
    return hashlib.sha1("|".join(map(str, values)).encode()).hexdigest()[:12]
