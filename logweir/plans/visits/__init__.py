"""Session, cohort retention and site navigation analysis."""
