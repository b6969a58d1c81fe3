"""Card analytics across load dates: statuses, spending, order funnel and identity resolution."""
