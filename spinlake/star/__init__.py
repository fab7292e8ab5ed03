"""The star schema: the `songplays` fact table and its dimensions."""
