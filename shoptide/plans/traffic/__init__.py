"""Jobs that clean the app log and compute visitor, session and bounce metrics."""
