"""The data model: seven keyed tables, and the scoring that derives two from the other five."""
