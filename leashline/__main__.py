from leashline.cli import main

main()
