"""Values the flight-record expressions rely on."""

# Rush-hour band limits in minutes after midnight: before 11:00 is Low,
# 17:00 to 21:00 inclusive is High, everything else Medium.
LOW_BEFORE = 660
HIGH_FROM = 1020
HIGH_UNTIL = 1260

# English month names for the texts "1" to "12".
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June", "July",
    "August", "September", "October", "November", "December",
)

# English weekday names for the texts "1" (Monday) to "7" (Sunday).
WEEKDAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")
