"""Business constants of the payments model.

These values define which rows count and how they convert; every operator
takes them as parameters with these defaults.
"""

# Currency code of the dollar, the anchor code quoted against it, the sender
# id used by system transfers and the status of a settled transaction.
DOLLAR_CODE = "420"
ANCHOR_CODE = "410"
SYSTEM_SENDER = -1
SETTLED_STATUS = "done"

# Status of the row that takes a settled operation back.
REVERSED_STATUS = "chargeback"

# Envelope type tags of the message topic (exact, case-sensitive).
CURRENCY_TAG = "CURRENCY"
TRANSACTION_TAG = "TRANSACTION"

# Route names, which are also the staging table kinds.
ROUTE_CURRENCIES = "currencies"
ROUTE_TRANSACTIONS = "transactions"

# Words in a landing-file name that select its staging table.
CURRENCIES_WORD = "currencies"
TRANSACTIONS_WORD = "batch"

# Default backfill window of the mart refresh.
DEFAULT_START = "2022-10-01"
DEFAULT_END = "2022-10-31"

# A message counts as late when sent more than this many seconds after its
# event time.
LATE_AFTER_SECONDS = 3600

# Staging column limits (characters).
MAX_CODE_LEN = 3
MAX_COUNTRY_LEN = 128
MAX_LABEL_LEN = 32

# Largest number of rows a dimension side may hold and still be broadcast.
BROADCAST_ROW_LIMIT = 2_000_000
