"""Quality gate validation outcomes and reject rates by traffic source."""
