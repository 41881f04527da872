"""DataFrame -> DataFrame operators over keyed hourly series."""
