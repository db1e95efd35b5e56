"""Business codes of the club chain's tables (transaction types, reasons, statuses, tenders), kept in one place."""

# Transaction types.
CHARGE = 1
PAYMENT = 2
SALE = 3
ADJUSTMENT = 4
REFUND = 5

# Transaction reasons.
REASON_MONTHLY_DUES = 28
REASON_PRODUCT_ASSESSMENT = 114
REASON_NEXT_MONTH_DUES = 254
REASON_JUNIOR_DUES = 125
REASON_REFUND_TO_HOME_CLUB = 108
REASON_ADJUSTMENT_EXCLUDED_FROM_CHARGEBACKS = 75
DUES_REASONS = (REASON_MONTHLY_DUES, REASON_NEXT_MONTH_DUES)

# Special employees.
EMPLOYEE_AUTOMATED = -2
EMPLOYEE_LOYALTY = -5
EMPLOYEE_ONLINE = -6

# Special clubs.
CORPORATE_CLUB = 13
ONLINE_STORE_CLUB = 9999

# Membership status.
STATUS_TERMINATED = 1
STATUS_ACTIVE = 2
STATUS_PENDING_TERMINATION = 3
STATUS_SUSPENDED = 4
TERMINATION_NON_PAYMENT = 24

# Member types.
PRIMARY = 1
PARTNER = 2
SECONDARY = 3
JUNIOR = 4
ADULT_TYPES = (PRIMARY, PARTNER, SECONDARY)

# Drawer status.
DRAWER_OPEN = 1
DRAWER_SUSPENDED = 2
DRAWER_CLOSED = 3

# Draft status.
DRAFT_PENDING = 1
DRAFT_RETURNED = 2
DRAFT_APPROVED = 3

# Tenders (payment types).
TENDER_CASH = 1
TENDER_CHECK = 2
TENDER_BANK_DRAFT = 3
CARD_TENDERS = (4, 5, 6)
TENDER_GIFT_CARD = 7
TENDER_LOYALTY = 8

# Product categories.
CAT_DUES = "dues"
CAT_JUNIOR_DUES = "junior_dues"
CAT_ENROLLMENT_FEE = "enrollment_fee"
CAT_PACKAGE = "package"
CAT_RECURRING = "recurring"
CAT_RETAIL = "retail"
CAT_GIFT_CARD = "gift_card"

# Open-item categories.
OPEN_DUES = "dues"
OPEN_PRODUCTS = "products"
