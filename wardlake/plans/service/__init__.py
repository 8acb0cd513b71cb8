"""Query service: route functions, plus batch validation, replay and analysis of its access log."""
