"""Test suite for the library. All names, text and files used in the tests are synthetic."""
