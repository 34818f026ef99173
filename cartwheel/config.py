"""Business constants: the log window, behaviour codes, labels and segment names.

Every operator takes these as defaults for its arguments, so a caller can point
the same code at another window, another reference date or another label set.
"""

from __future__ import annotations

import datetime as _dt

# The analysed log window, both ends included, and the RFM reference date.
WINDOW_START = _dt.date(2017, 11, 25)
WINDOW_END = _dt.date(2017, 12, 3)
AS_OF = _dt.date(2017, 12, 3)

# Behaviour codes in funnel order, with their display labels
# (view, favourite, add to cart, purchase).
CODES = ("pv", "fav", "cart", "buy")
BEHAVIOR_LABELS = {"pv": "浏览", "fav": "收藏", "cart": "加购", "buy": "购买"}

# RFM segment codes and their display labels, in rule order.
SEGMENT_LABELS = {
    "high_value": "高价值用户",
    "potential": "潜力用户",
    "lapsed_high_value": "流失高价值用户",
    "low_value": "低价值用户",
    "never_purchased": "未购买用户",
    "general": "一般用户",
}

# Marketing actions: segment, action, and the share of all users the segment
# must strictly exceed for the action to fire.
SEGMENT_ACTIONS = (
    ("high_value", "loyalty_care", 0.0),
    ("lapsed_high_value", "win_back", 0.01),
    ("never_purchased", "first_order_push", 0.1),
    ("potential", "spend_promotion", 0.0),
)

# Recency given to users who never bought.
NO_PURCHASE_RECENCY = 999

# Header line of the delivered CSV log files.
LOG_HEADER = "user_id,item_id,category_id,behavior_type,timestamp"

# Alert threshold for the last funnel step, in hundredths of a percent (5.00%).
PURCHASE_ALERT_HUNDREDTHS = 500

# Calendar range of timestamps (0001-01-01 .. 9999-12-31 23:59:59 UTC) in epoch
# seconds; epoch values outside it are not a time at all.
MIN_CALENDAR_EPOCH = -62135596800
MAX_CALENDAR_EPOCH = 253402300799
