"""General DataFrame -> DataFrame operators, independent of the trip domain."""
