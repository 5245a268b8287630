@line_misfits@
