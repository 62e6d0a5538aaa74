"""Constants for source system codes and the codes published in the output tables."""

# A scope is the composite key of owner, entity and team. Label history is tracked per scope.
SCOPE_COLUMNS = (
    "owner_entity_id",
    "owner_entity_type",
    "entity_id",
    "entity_type",
    "team",
)

# Columns that uniquely identify a scope for a fixed team and owner type.
TRANSACTION_COLUMNS = ("owner_entity_id", "entity_id", "entity_type")

# Filter values for the labels that the models cover.
TEAM = "AML"
OWNER_TYPE = "PROFILE"
TRANSFER = "TRANSFER"
CARD = "CARD_TRANSACTION"
DIRECT_DEBIT = "DIRECT_DEBIT_TRANSACTION"
TRANSACTION_TYPES = (TRANSFER, CARD, DIRECT_DEBIT)

# Event types in the change log.
INSERT = "INSERT"
UPDATE = "UPDATE"
DELETE = "DELETE"
EVENT_TYPES = (INSERT, UPDATE, DELETE)

# Sentinel end date for open-ended intervals.
OPEN_END_DATE = "9999-01-01"

# Published name of the join path from each transaction type to its money movements.
BRIDGE_PATHS = {
    TRANSFER: "TRANSFER_REQUEST_ID_TO_REPORT_ACTION_STEP",
    CARD: "CARD_PLASTIC_TRANSACTION_ID_TO_REPORT_ACTION_STEP",
    DIRECT_DEBIT: "DIRECT_DEBIT_TO_BALANCE_TRANSACTION_TO_REPORT_ACTION_STEP",
}

# Step types that move money, and the movement types that are customer payments.
WITHDRAWAL = "WITHDRAWAL"
DEPOSIT = "DEPOSIT"
SAME_CURRENCY = "same_ccy"
CROSS_CURRENCY_ROUTE = "cross_ccy"

# Suspicious activity report (SAR) value excludes this typology group, and payments labelled
# more than this many days after they completed.
FRAUD_LABEL_GROUP = "FRAUD"
MAX_LABEL_DELAY_DAYS = 90

# Data quality statuses for a scope's label history.
SINGLE_ACTIVE_LABEL = "EXACT_SINGLE_ACTIVE_LABEL"
PARALLEL_NO_UPDATE = "EXACT_PARALLEL_NO_UPDATE"
LEFT_CENSORED = "LEFT_CENSORED_UPDATE_START"
AMBIGUOUS_PARALLEL_UPDATE = "AMBIGUOUS_PARALLEL_UPDATE"
INCOMPLETE_HISTORY = "INCOMPLETE_HISTORY"
UNRESOLVED_STATUSES = (AMBIGUOUS_PARALLEL_UPDATE, INCOMPLETE_HISTORY)

# Statuses for attributing a label to its originating case.
NO_LABEL_ID = "NO_LABEL_ID"
ORIGIN_NOT_OBSERVED = "ORIGIN_EVENT_NOT_OBSERVED"
NO_ASSOCIATION = "NO_RETAINED_CASE_ASSOCIATION"
UNIQUE_ORIGIN = "UNIQUE_SAME_DAY_CANDIDATE_ORIGIN"
MULTIPLE_SAME_DAY_CASES = "MULTIPLE_SAME_DAY_CASES"
OTHER_DAYS_ONLY = "LATER_CASE_ASSOCIATION_ONLY"
HISTORY_UNRESOLVED = "LABEL_HISTORY_UNRESOLVED"

# Reconciliation statuses: which sides of the comparison contain a movement.
BOTH = "BOTH"
CURRENT_ONLY = "CURRENT_ONLY"
PROPOSED_ONLY = "PROPOSED_ONLY"
TOTAL = "TOTAL"
