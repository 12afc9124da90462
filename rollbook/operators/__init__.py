"""Generic DataFrame operators with no enrolment-specific logic."""
