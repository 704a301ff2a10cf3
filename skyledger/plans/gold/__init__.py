"""Jobs for the four Gold tables and related metrics."""
