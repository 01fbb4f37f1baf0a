"""Fixed values of the data model."""

from __future__ import annotations

# The zero address: a transfer from it is a mint, to it a burn.
ZERO_ADDRESS = "0x" + "0" * 40

# Token standard of fungible contracts; their transfers are not NFT holdings.
FUNGIBLE_STANDARD = "ERC20"

# Token standard of contracts whose tokens are unique, each with one owner at a time.
UNIQUE_STANDARD = "ERC721"

# Constants of every transfer read from a wallet transaction page.
TRANSFER_CHAIN = "ethereum"
TRANSFER_EVENT_TYPE = "transfer"
TRANSFER_QUANTITY = 1
PAYMENT_TOKEN_SYMBOL = "eth"
PAYMENT_TOKEN_DECIMALS = 18

# Providers: (source, provider, name, default page).  Numbered paging starts at
# "0", token (cursor) paging at "".
WALLET_PROVIDER = ("chainindex", "ledgerscan", "Ledger Scan", "0")
MARKETPLACE_PROVIDER = ("marketfeed", "bazaarhub", "Bazaar Hub", "")
ABI_PROVIDER = ("contractabi", "abiscan", "Abi Scan", "")

# Endpoints of the landed responses table.
ENDPOINT_TRANSACTIONS = "transactions"
ENDPOINT_EVENTS = "events"
ENDPOINT_CONTRACT = "contract"
ENDPOINT_ABI = "abi"

# Request topics.
TOPIC_ADDRESS_REQUEST = "address_request"
TOPIC_EVENT_REQUEST = "asset_contract_event_request"
TOPIC_ANALYTICS_REQUEST = "analytics_address_request"
TOPIC_CONTRACT_REQUEST = "asset_contract_request"

# Output topics.
TOPIC_CONTRACT = "asset_contract"
TOPIC_MARKET_EVENT = "asset_contract_event"
TOPIC_TRANSACTION_EVENT = "transaction_event"
TOPIC_CURSOR = "data_provider_cursor"
TOPIC_ANALYTICS_RESULT = "analytics_address_result"
TOPIC_FAILURE = "failure_event"

# Data types carried in envelope headers and the version of each.
DATA_TYPE_VERSIONS = {
    "AssetContractRequest": "2022-06-17",
    "AssetContract": "2022-06-17",
    "AssetContractEventRequest": "2022-06-17",
    "AssetContractEvent": "2022-06-17",
    "AddressRequest": "2022-06-17",
    "TransactionEvent": "2022-06-17",
    "DataProviderCursor": "2022-06-17",
    "AnalyticsRequest": "2022-06-17",
    "AnalyticsResultStatsV1": "2022-08-12",
    "DataProviderError": "2022-06-17",
    "AddressType": "2022-06-17",
}

# Failure routing: attempts at which a request goes to dead letter, and the
# statuses that are worth retrying.
MAX_ATTEMPTS = 10
RETRY_STATUS = 429
SERVER_ERROR_FROM = 500

# An address classification stays valid this long.
ADDRESS_TYPE_TTL_DAYS = 365

# Suppression windows of the time gates, in seconds.
PAGE_REQUEST_TTL_SECONDS = 5 * 60
CONTRACT_REQUEST_TTL_SECONDS = 2 * 60 * 60
ANALYTICS_REQUEST_TTL_SECONDS = 2 * 60 * 60

# Query parameters that carry credentials and are stripped from stored URLs.
CREDENTIAL_PARAMETERS = ("key", "apikey")

# Evaluation time used by the registered jobs when none is given: the start of
# 2025, after every transfer of the landed data.
DEFAULT_AS_OF = "2025-01-01 00:00:00"
