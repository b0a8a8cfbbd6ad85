"""Library test suite. Set TEST_DATA_DIR to the location of the sample tables."""
