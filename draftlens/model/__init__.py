"""Star schema built from staging: four dimensions, four base fact tables and two summary tables."""
