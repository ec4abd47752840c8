"""CRM code values and defaults shared across jobs."""

from datetime import datetime

# Deal stage semantics (deals.stage_semantic_id, deal_stages.semantics).
OPEN = "P"
WON = "S"
LOST = "F"

# Entity type that owns an activity (activities.owner_type_id).
OWNER_LEAD = 1
OWNER_DEAL = 2
OWNER_CONTACT = 3
OWNER_COMPANY = 4

# Activity type (activities.type_id).
MEETING = 1
CALL = 2
TASK = 3
EMAIL = 4
SMS = 6
ACTIVITY_NAMES = {
    MEETING: "meeting",
    CALL: "call",
    TASK: "task",
    EMAIL: "email",
    SMS: "sms",
}

# Activity direction (activities.direction).
OUTGOING = 1
INCOMING = 2

# Load status (sync_log.status).
RUNNING = "running"
COMPLETED = "completed"
FAILED = "failed"

# The only activities.provider_id whose records include a call duration.
TELEPHONY_PROVIDER = "VOXIMPLANT"

# Defaults for a missing currency and a missing or zero sort order.
DEFAULT_CURRENCY = "RUB"
DEFAULT_SORT = 500

# Status code of a successful response from an external service.
HTTP_OK = 200

# Number of records in a full API page.
PAGE_SIZE = 50

# Default as-of time for queries, fixed so that results are reproducible.
# The load log is evaluated as of the warehouse's last load. The CLI passes the current time for both.
DEFAULT_AS_OF = datetime(2025, 11, 1)
DEFAULT_LOG_AS_OF = datetime(2025, 10, 30)
