"""Report definitions over silver rows, logged requests and the file manifest."""
