"""DataFrame operators: columns, readings, lines, messages, lake, serving, indicators, sampling."""
