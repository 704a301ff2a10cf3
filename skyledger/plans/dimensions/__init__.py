"""Jobs for the SCD2 airline dimension and the calendar dimension."""
