"""Fleet-wide metrics derived from trips, infractions and readings."""
