"""Jobs that assess, remediate and report on the security inventory."""
