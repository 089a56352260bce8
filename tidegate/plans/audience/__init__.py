"""User, session and page analytics over the event history."""
