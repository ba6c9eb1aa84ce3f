"""Column expressions shared by the operators; all run inside the JVM except
:mod:`tabscore.functions.text`, a small formatting helper for reports."""
