"""Run logging and monitoring reports for mart builds."""
