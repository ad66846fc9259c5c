"""Pipeline constants, and settings that can be overridden through the Spark configuration."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import SparkSession

# Jobs never read the wall clock, so reruns are deterministic. These are the default times used
# when the caller passes none; the command line passes the current time instead.
STORES_AS_OF = datetime(2025, 1, 31)
FEEDS_AS_OF = datetime(2025, 2, 14)
TRAINING_CUTOFF = datetime(2025, 2, 10)
TICK_TIMES = "2025-02-02,2025-02-04,2025-02-18"

# How long a posting is retained in the history for deduplication.
RETENTION_DAYS = 3
RETENTION = timedelta(days=RETENTION_DAYS)

# The job board's page size and the maximum number of results it shows for a search.
CARDS_PER_PAGE = 25
LAST_RESULT = 1000

# The placeholder that users write for a redacted password.
MASKED_PASSWORD = "*****"


@dataclass(frozen=True)
class Setting:
    """A value read from the active session (``--conf key=value``) when a plan is built."""

    key: str
    default: str

    def text(self) -> str:
        return SparkSession.active().conf.get(self.key, self.default)

    def number(self) -> int:
        return int(self.text())

    def items(self) -> list[str]:
        return [item.strip() for item in self.text().split(",") if item.strip()]


BOARD_DOMAIN = Setting("spark.jobsieve.board.domain", "jobboard.example")

# The backend's name for the board, stored in a position's `source`.
BOARD_SOURCE = Setting("spark.jobsieve.board.source", "board")

# Domains of applicant tracking systems.
ATS_DOMAINS = Setting(
    "spark.jobsieve.board.atsDomains",
    "applyhub.example,hiredesk.example,talentgate.example,staffport.test,recruitbay.test",
)

# Badges and posting-age labels on a card; a line with one is not a title, company or location.
NOISE_LABELS = Setting(
    "spark.jobsieve.board.noiseLabels",
    "Easy Apply,Promoted,Actively recruiting,Be an early applicant,"
    "1 week ago,2 weeks ago,days ago,hours ago,Viewed",
)

# YAML files to load the candidate configuration from, instead of the landed table.
WORKFLOW_FILES = Setting("spark.jobsieve.workflowFiles", "")

# Defaults for values set in neither a candidate's entry nor its workflow's settings.
DEFAULT_DISTANCE = Setting("spark.jobsieve.default.distanceMiles", "50")
DEFAULT_KEYWORDS = Setting("spark.jobsieve.default.keywords", "")
DEFAULT_BLOCK_WORDS = Setting("spark.jobsieve.default.blockWords", "")

# A published position's country when it can't be inferred from the zip code or location.
DEFAULT_COUNTRY = Setting("spark.jobsieve.default.country", "USA")

# Maximum rows of one group that an order-dependent operator assigns to a single task.
MAX_GROUP_ROWS = Setting("spark.jobsieve.maxGroupRows", "100000")

# Maximum input size per micro-batch when a stream follows a feed.
MAX_BATCH_BYTES = Setting("spark.jobsieve.stream.maxBatchBytes", str(64 << 30))

# Maximum concurrent connections to the backend's database or endpoint.
DELIVERY_CONNECTIONS = Setting("spark.jobsieve.delivery.connections", "8")
