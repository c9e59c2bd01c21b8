"""GPS analytics for walks: tracking coverage, distance and walking areas."""
