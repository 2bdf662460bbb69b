"""Labels and thresholds of the scoring rules, kept in one place.

The label strings are part of every output: downstream dashboards and
filters compare them exactly.
"""

# Risk levels shared by stockout, site selection, courier and delay scoring.
LOW, MEDIUM, HIGH, CRITICAL = "Low", "Medium", "High", "Critical"
RISK_LEVELS = (LOW, MEDIUM, HIGH, CRITICAL)

# Replenishment status of a stock position, from most to least urgent.
CRITICAL_REPLENISHMENT = "Critical Replenishment Needed"
REORDER_NEEDED = "Reorder Needed"
MONITOR_CLOSELY = "Monitor Closely"
HEALTHY = "Healthy"
REPLENISHMENT_STATUSES = (CRITICAL_REPLENISHMENT, REORDER_NEEDED, MONITOR_CLOSELY, HEALTHY)

NATIONAL = "National"          # a site or courier region that serves every region
PLATINUM, GOLD = "Platinum", "Gold"
PREMIUM_TIERS = (PLATINUM, GOLD)

# Exception types and the teams that own them.
INVENTORY_SHORTAGE = "Inventory Shortage"
STOCKOUT_RISK = "Stockout Risk"
WAREHOUSE_CONGESTION = "Warehouse Congestion"
COURIER_DELAY = "Courier Delay"
SLA_BREACH_RISK = "SLA Breach Risk"
HIGH_VALUE_CUSTOMER_RISK = "High Value Customer Risk"
MANUAL_REVIEW_REQUIRED = "Manual Review Required"
NO_IMMEDIATE_EXCEPTION = "No Immediate Exception"

INVENTORY_PLANNING = "Inventory Planning"
WAREHOUSE_OPERATIONS = "Warehouse Operations"
TRANSPORT_MANAGEMENT = "Transport Management"
SLA_CONTROL_TOWER = "SLA Control Tower"
CUSTOMER_EXPERIENCE = "Customer Experience"
OPERATIONS_ANALYST = "Operations Analyst"
STANDARD_OPERATIONS = "Standard Operations"

PRIORITIES = ("P1", "P2", "P3", "P4")
AT_RISK, WATCH, ALL_HEALTHY = "At Risk", "Watch", "Healthy"

# Thresholds.  Each rule family reads its boundaries on its own side on purpose:
# a utilisation of exactly 90 is the middle band when scoring a site and when
# scoring delay, but already counts as congestion when classifying exceptions.
SCORE_LEVEL_BANDS = (80, 60, 40)            # clamped score >= band: Low, Medium, High
DELAY_CATEGORY_BANDS = (30, 60, 80)         # delay score <= band: Low, Medium, High
HIGH_VALUE_ORDER = 50000.0                  # order value that makes an at-risk order high value
SLA_SCORE_THRESHOLD = 75                    # delay score that is an SLA breach risk by itself
