"""``DataFrame -> DataFrame`` operators. None collects data to the driver."""
