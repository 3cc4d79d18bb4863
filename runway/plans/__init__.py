"""End-to-end jobs. Functions named ``*_job`` take a session and a folder of tables."""
