"""The session and data folder of the other tests."""
