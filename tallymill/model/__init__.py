"""Binary classification: splitting, feature preparation, fitting, scoring and evaluation."""
